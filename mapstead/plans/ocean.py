"""Dissolve ocean tiles into connected water bodies whose boundaries form the coastline.

The union is fully distributed. For each pair of intersecting tiles, find the boundary segments of
one that the other covers. The remaining segments are the coastline, oriented with the water on the
left, and each body's area and perimeter are sums over those segments.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapstead.functions.batch import with_column_once
from mapstead.functions.geometry import describe, overlay, repair
from mapstead.model.layers import WATER
from mapstead.operators import spatial, touching
from mapstead.operators.copies import deduplicate_with_counts
from mapstead.operators.outlines import order_ring_edges
from mapstead.operators.redrawing import redrawn
from mapstead.operators.skew import Lookup, with_group_aggregates
from mapstead.sources import inputs
from mapstead.sources.extracts import export
from mapstead.sources.inputs import Source
from mapstead.workspace import new_folder, materialize, materialize_with_metrics

# Maximum number of ring edges per output row.
CHUNK_EDGES = 4096


def _repair_tiles(tiles: DataFrame) -> DataFrame:
    """Repair tiles into valid polygons, oriented with the water on the left."""
    flagged = with_column_once(
        tiles, "faulty", F.size(repair.polygon_defects("geometry")) > 0
    )
    flagged, metrics = materialize_with_metrics(flagged, faulty=F.count_if("faulty"))
    valid_tiles = flagged.where("NOT faulty").withColumn(
        "geometry", repair.tidied("geometry")
    )
    if metrics["faulty"]:
        valid_tiles = valid_tiles.unionByName(
            redrawn(flagged.where("faulty"), even_odd=True)
        )
    return valid_tiles.drop("faulty")


def _find_covered_segments(tiles: Lookup, links: DataFrame) -> DataFrame:
    """For both tiles of each pair in ``links``, find the edge segments covered by the other."""
    directed_links = links.selectExpr("stack(2, a, b, b, a) AS (id, facing)")
    neighbours = tiles.join(directed_links, ["id"]).selectExpr(
        "facing AS id",
        "geometry AS other_geometry",
        "id < facing AS other_has_priority",
    )
    segments = overlay.hidden_stretches(
        "geometry", "other_geometry", "other_has_priority"
    )
    return tiles.join(neighbours, ["id"]).select("body_id", "id", F.inline(segments))


def _extract_coastline(tiles: DataFrame, hidden: DataFrame) -> DataFrame:
    """Sweep along each edge and keep the parts not covered by any segment in ``hidden``."""
    indexed_edges = F.posexplode(describe.ring_edges("geometry")).alias("edge", "ends")
    edges = tiles.select("body_id", "id", indexed_edges).select(
        "body_id", "id", "edge", "ends.*"
    )
    segments = edges.withColumn("hides", F.lit(0)).unionByName(
        hidden.withColumn("hides", F.lit(1))
    )
    edge_window = Window.partitionBy("id", "edge")
    sweep_window = edge_window.orderBy(F.expr("x * heading.x"), F.expr("y * heading.y"))
    return (
        segments.selectExpr(
            "body_id",
            "id",
            "edge",
            "IF(hides = 0, struct(sign(x1 - x0) AS x, sign(y1 - y0) AS y), NULL) AS heading",
            "stack(2, x0, y0, hides, x1, y1, -hides) AS (x, y, change)",
        )
        .withColumn("heading", F.max("heading").over(edge_window))
        .select(
            "body_id",
            F.col("x").alias("x0"),
            F.col("y").alias("y0"),
            F.lead("x").over(sweep_window).alias("x1"),
            F.lead("y").over(sweep_window).alias("y1"),
            F.sum("change").over(sweep_window).alias("hidden_by"),
        )
        .where("hidden_by = 0 AND (x0 != x1 OR y0 != y1)")
        .drop("hidden_by")
    )


def _assemble_rings(coastline: DataFrame) -> DataFrame:
    """Assemble each water body's rings as numbered chunks of vertices."""
    edges = order_ring_edges(coastline, "body_id")
    ring_keys = ["body_id", "ring"]
    twice_signed_area = F.expr(
        "sum((edge.x0 - edge.x1) * (edge.y0 + edge.y1 - 2 * ring.y0))"
    )
    rings = Lookup(
        edges.groupBy(*ring_keys).agg(
            (twice_signed_area < 0).alias("is_hole"), F.max("steps").alias("last")
        )
    )
    vertices = """array_prepend(transform(edges.edge, e -> struct(e.x1 AS x, e.y1 AS y)),
                                struct(edges[0].edge.x0 AS x, edges[0].edge.y0 AS y))"""
    return (
        rings.join(edges, ring_keys)
        .groupBy(
            *ring_keys, "is_hole", F.expr(f"(last - steps) DIV {CHUNK_EDGES} AS chunk")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("steps", "edge")), asc=False).alias(
                "edges"
            )
        )
        .selectExpr(
            "body_id",
            "xxhash64(ring) AS ring_id",
            "is_hole",
            "chunk",
            f"{vertices} vertices",
        )
    )


def dissolve(tiles: DataFrame, output: str) -> DataFrame:
    """Dissolve intersecting polygons (``id``, ``geometry``) into bodies and return their metrics.

    A real coastline is too large for a single value, so rings are written to ``output`` in chunks:
    ``body_id``, ``ring_id``, ``is_hole``, a zero-based ``chunk`` index and ``vertices``. Each chunk
    starts where the previous one ends, and the last closes the ring. Rings are oriented with the
    water on the left.
    """
    unique_tiles = spatial.usable(deduplicate_with_counts(tiles))
    polygons = spatial.ShapeSet(unique_tiles.where("dimension = 2"))
    links = materialize(touching.find_intersecting_pairs(polygons))
    components = touching.with_component(polygons.rows, links)
    labelled = with_group_aggregates(
        components, "component", F.min("id").alias("body_id")
    )
    tile_lookup = Lookup(
        _repair_tiles(labelled.select("body_id", "id", "copies", "geometry"))
    )
    coastline = materialize(
        _extract_coastline(tile_lookup.rows, _find_covered_segments(tile_lookup, links))
    )

    export(_assemble_rings(coastline), output)
    return (
        coastline.unionByName(
            tile_lookup.rows.select("body_id", "copies"), allowMissingColumns=True
        )
        .groupBy("body_id")
        .agg(
            F.expr("sum(copies) AS tile_count"),
            F.expr("nvl(sum((x0 - x1) * (y0 + y1) / 2), 0) AS area_deg2"),
            F.expr("nvl(sum(hypot(x1 - x0, y1 - y0)), 0) AS outline_deg"),
            F.expr("count(x0) AS edge_count"),
        )
    )


def dissolve_ocean(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the dissolved ocean and return each body's tile count, area and coastline length."""
    tiles = (
        inputs.rows(spark, source, WATER)
        .where("subtype = 'ocean'")
        .select("id", "geometry")
    )
    bodies = dissolve(
        inputs.deduplicate_features(WATER, tiles), output or new_folder(spark, "ocean")
    )
    return bodies.select("body_id", "tile_count", "area_deg2", "outline_deg")
