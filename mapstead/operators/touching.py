"""Connected components of shapes that intersect, directly or transitively."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapstead.functions import boxes, cells
from mapstead.functions.geometry import relate
from mapstead.operators import spatial
from mapstead.operators.components import connected_components
from mapstead.operators.grid import BoxIndex
from mapstead.operators.skew import Lookup, with_group_aggregates
from mapstead.workspace import materialize

# Intersecting shapes are first merged within grid cells of this level, about 3.5 km high.
PARTITION_CELL_LEVEL = 7

# Above this count, shapes covering one point form a clique ("pile") and skip pairwise comparison.
CLIQUE_SIZE = 32


def find_intersecting_pairs(
    shapes: spatial.ShapeSet, condition: Column | None = None
) -> DataFrame:
    """Return the links ``a`` < ``b`` between intersecting shapes."""
    partition_key = cells.partition_key_sql(
        "envelope.xmin", "envelope.ymin", PARTITION_CELL_LEVEL
    )
    pairs = spatial.filter_intersecting(shapes.candidate_pairs(condition))
    return pairs.selectExpr("id AS a", "other_id AS b", f"{partition_key} AS district")


def with_component(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add each row's connected ``component``, defaulting to its own ``id`` if it has no links."""
    components = Lookup(connected_components(links).withColumnRenamed("node", "id"))
    labelled = components.join(df, ["id"], "left")
    return labelled.withColumn("component", F.coalesce("component", "id"))


def _with_anchor_point(shapes: DataFrame) -> DataFrame:
    """Add a grid-snapped centre as ``lon`` and ``lat``, which near-duplicates usually share."""
    min_side = "least(envelope.xmax - envelope.xmin, envelope.ymax - envelope.ymin)"
    step = f"pow(2, floor(log2(greatest({min_side}, 1e-12D))) - 2)"
    lon, lat = (
        f"rint((envelope.{a}min + envelope.{a}max) / 2 / {step}) * {step}" for a in "xy"
    )
    return shapes.selectExpr("*", f"{lon} AS lon", f"{lat} AS lat")


def _find_links_between_cliques(
    clique_members: DataFrame, links: DataFrame
) -> DataFrame:
    """Link neighbouring cliques whose members intersect, unless ``links`` already connects them."""
    clique_bounds = clique_members.groupBy(F.col("pile").alias("id")).agg(
        *boxes.bounds_aggregates("envelope")
    )
    clique_bounds = with_component(
        clique_bounds.selectExpr("id", f"{boxes.FLAT_BOX_SQL} AS hull"), links
    )
    is_disconnected = F.expr("id < other_id AND component != other_component")
    neighbours = BoxIndex.build(clique_bounds, "hull").self_join(is_disconnected)
    neighbours = materialize(
        neighbours.selectExpr("id AS one", "other_id AS other", "hull", "other_hull")
    )

    def find_members_in_bounds(clique_col: str, bounds_col: str) -> DataFrame:
        bounds = Lookup(
            neighbours.selectExpr(
                "one", "other", f"{clique_col} AS pile", f"{bounds_col} AS faced"
            )
        )
        candidates = bounds.join(
            clique_members, ["pile"], condition=boxes.intersects("envelope", "faced")
        )
        return candidates.select("one", "other", "id", "bbox", "geometry")

    other_members = find_members_in_bounds("other", "hull").toDF(
        "one", "other", "other_id", "other_bbox", "other_geometry"
    )
    bboxes_overlap = boxes.intersects("bbox", "other_bbox")
    pairs = Lookup(other_members).join(
        find_members_in_bounds("one", "other_hull"),
        ["one", "other"],
        condition=bboxes_overlap,
    )
    return (
        spatial.filter_intersecting(pairs)
        .selectExpr("one AS a", "other AS b", "hash(one)")
        .distinct()
    )


def build_connectivity_links(shapes: spatial.ShapeSet) -> DataFrame:
    """Build links that preserve connected components without enumerating pairs within a clique.

    Shapes covering the same point all intersect, so each is linked only to its clique's
    representative (the smallest ID), which joins the non-clique shapes in the regular self-join.
    """
    bboxes_overlap = boxes.intersects("bbox", "other_bbox")
    anchored = _with_anchor_point(shapes.rows)
    dense_anchors = Lookup(
        anchored.groupBy("lon", "lat")
        .count()
        .where(f"count > {CLIQUE_SIZE}")
        .drop("count")
    )
    if dense_anchors.is_empty:
        return find_intersecting_pairs(shapes, bboxes_overlap)
    covers_anchor = boxes.intersects(boxes.POINT_BOX_SQL, "bbox") & relate.covers_point(
        "geometry", "lon", "lat"
    )
    clique_members = materialize(
        dense_anchors.join(anchored, ["lon", "lat"], "left_semi")
    ).where(covers_anchor)
    clique_members = materialize(
        clique_members.withColumn("pin", F.struct("lon", "lat")).drop("lon", "lat")
    )
    clique_members = materialize(
        with_group_aggregates(clique_members, "pin", F.min("id").alias("pile")).drop(
            "pin"
        )
    )
    non_representatives = clique_members.where("id != pile")
    remaining = spatial.ShapeSet(
        Lookup(non_representatives.select("id")).join(shapes.rows, ["id"], "left_anti")
    )
    other_shapes = remaining.rows.selectExpr("id AS other_id", "bbox", "geometry")
    external_pairs = spatial.filter_intersecting(
        spatial.find_box_candidate_pairs(non_representatives, other_shapes).where(
            "pile != other_id"
        )
    )
    links = materialize(
        find_intersecting_pairs(remaining, bboxes_overlap)
        .union(non_representatives.selectExpr("pile", "id", "hash(id)"))
        .union(external_pairs.selectExpr("pile", "other_id", "hash(pile)").distinct())
    )
    return links.union(_find_links_between_cliques(clique_members, links))
