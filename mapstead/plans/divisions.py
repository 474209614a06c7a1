"""Administrative area relationships: levels, land/maritime pairs, parents and neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions import boxes, sphere
from mapstead.functions.geometry import describe, relate
from mapstead.model.layers import DIVISION_AREAS
from mapstead.model.vocabulary import DIVISION_CLASSES, DIVISION_SUBTYPES, to_sql_list
from mapstead.operators import spatial
from mapstead.operators.copies import replace_geometry_with_key, deduplicate_with_counts
from mapstead.operators.skew import Lookup, with_group_aggregates
from mapstead.plans import statements
from mapstead.sources import inputs
from mapstead.sources.inputs import Source

# Subtype rank, from 1 (country) to 12 (microhood); null for unknown subtypes.
SUBTYPE_RANK = (
    f"int(nullif(array_position(array{to_sql_list(DIVISION_SUBTYPES)}, subtype), 0))"
)

LAND_OR_MARITIME = (
    f"class IN {to_sql_list(DIVISION_CLASSES)} AND division_id IS NOT NULL"
)


def subtype_from_rank_sql(rank: str) -> str:
    """Build SQL that maps a rank to its subtype, the inverse of ``SUBTYPE_RANK``."""
    return f"get(array{to_sql_list(DIVISION_SUBTYPES)}, {rank} - 1)"


def read_land_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Read the land areas (clipped to the coastline) with their ``area_id`` and ``subtype``."""
    areas = inputs.rows(spark, source, DIVISION_AREAS).where("class = 'land'")
    return areas.selectExpr("id AS area_id", "subtype", "bbox", "geometry")


def aggregate_per_area(
    areas: DataFrame, matches: DataFrame, **aggregates: str
) -> DataFrame:
    """Join each area to SQL aggregates of ``matches`` by ``outline``, using 0 if unmatched."""
    aggregated = matches.groupBy("outline").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )
    joined = Lookup(aggregated).join(
        replace_geometry_with_key(areas), ["outline"], "left"
    )
    return joined.drop("outline").fillna(0, list(aggregates))


def division_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each area's subtype, and flag each division's display area and geocoding area."""
    areas = inputs.rows(spark, source, DIVISION_AREAS)
    # Join back on the unique area id so that large divisions do not cause skew.
    selected_areas = (
        areas.where("is_land OR is_territorial")
        .groupBy("division_id", F.expr("IF(division_id IS NULL, id, NULL)"))
        .agg(
            F.expr("min(IF(is_land, id, NULL)) AS drawn"),
            F.expr("min(IF(is_territorial, id, NULL)) AS geocoded"),
        )
        .selectExpr(
            "explode(array_distinct(array(drawn, geocoded))) AS id", "drawn", "geocoded"
        )
    )
    return areas.join(selected_areas, "id", "left").selectExpr(
        "id",
        "division_id",
        "subtype",
        "admin_level",
        f"{SUBTYPE_RANK} AS subtype_rank",
        "id <=> drawn AS for_display",
        "id <=> geocoded AS for_geocoding",
    )


DIVISION_LEVELS_SQL = f"""
    SELECT id, division_id, subtype, admin_level,
           list_position(list_value{to_sql_list(DIVISION_SUBTYPES)}, subtype) AS subtype_rank,
           coalesce(id = min(id) FILTER (is_land) OVER division, false) AS for_display,
           coalesce(id = min(id) FILTER (is_territorial) OVER division, false) AS for_geocoding
    FROM raw_division_areas
    WINDOW division AS (PARTITION BY division_id, CASE WHEN division_id IS NULL THEN id END)"""


def find_coastal_divisions(areas: DataFrame) -> Lookup:
    """Return the ``division_id`` values that have both classes among ``LAND_OR_MARITIME`` areas."""
    has_both = F.expr(
        "bool_or(class = 'land') AND bool_or(class = 'maritime') AS has_both"
    )
    return Lookup(
        areas.groupBy("division_id").agg(has_both).where("has_both").drop("has_both")
    )


def land_maritime_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each division's land and maritime areas, keeping unmatched areas."""
    areas = inputs.rows(spark, source, DIVISION_AREAS).where(LAND_OR_MARITIME)

    def filter_by_class(area_class: str) -> DataFrame:
        filtered = areas.where(F.col("class") == area_class)
        return filtered.selectExpr(
            "division_id", f"id AS {area_class}_id", f"bbox AS {area_class}"
        )

    # A full outer join cannot be salted, so matched and unmatched areas are computed separately.
    join_keys = ["division_id"]
    pairs = Lookup(filter_by_class("maritime")).join(filter_by_class("land"), join_keys)
    id_exprs = (
        f"IF(class = '{area_class}', id, NULL) AS {area_class}_id"
        for area_class in DIVISION_CLASSES
    )
    unmatched = (
        find_coastal_divisions(areas)
        .join(areas, join_keys, "left_anti")
        .selectExpr(*join_keys, *id_exprs)
    )
    pairs = pairs.unionByName(unmatched, allowMissingColumns=True)
    pairing = "IF(land_id IS NULL, 'maritime_only', IF(maritime_id IS NULL, 'land_only', 'both'))"
    both_boxes_valid = boxes.is_valid("land") & boxes.is_valid("maritime")
    return pairs.select(
        "division_id",
        "land_id",
        "maritime_id",
        F.expr(pairing).alias("pairing"),
        F.when(both_boxes_valid, boxes.contains("maritime", "land")).alias(
            "box_covers"
        ),
    )


LAND_MARITIME_PAIRS_SQL = f"""
    WITH areas AS (FROM raw_division_areas WHERE division_id IS NOT NULL)
    SELECT division_id, l.id AS land_id, m.id AS maritime_id,
           CASE WHEN l.id IS NULL THEN 'maritime_only' WHEN m.id IS NULL THEN 'land_only'
                ELSE 'both' END AS pairing,
           CASE WHEN {statements.is_valid_box("l.bbox")} AND {statements.is_valid_box("m.bbox")}
                THEN m.bbox.xmin <= l.bbox.xmin AND m.bbox.xmax >= l.bbox.xmax
                 AND m.bbox.ymin <= l.bbox.ymin AND m.bbox.ymax >= l.bbox.ymax END AS box_covers
    FROM (FROM areas WHERE class = 'land') l
    FULL JOIN (FROM areas WHERE class = 'maritime') m USING (division_id)"""


def division_parents(spark: SparkSession, source: Source) -> DataFrame:
    """Find each land area's parent: the most specific higher-level area covering all vertices."""
    land_areas = (
        inputs.rows(spark, source, DIVISION_AREAS)
        .where(f"class = 'land' AND subtype IN {to_sql_list(DIVISION_SUBTYPES)}")
        .selectExpr("id AS area_id", f"{SUBTYPE_RANK} AS rank", "country", "geometry")
    )
    children = spatial.Probes.of(land_areas).where("dimension = 2")
    parents = deduplicate_with_counts(
        land_areas.where(F.col("rank") < len(DIVISION_SUBTYPES)), "area_id"
    )
    parents = parents.selectExpr(
        "struct(-rank AS breadth, area_id, country) AS parent", "copies", "geometry"
    )
    is_higher_level = F.expr("other_dimension = 2 AND -parent.breadth < rank")
    contains_envelope = boxes.contains("other_envelope", "envelope")
    covers_vertices = relate.covers_vertices(
        "other_geometry", spatial.geometry_for_exact_test()
    )
    return (
        spatial.find_candidate_pairs(
            children, parents, is_higher_level & contains_envelope
        )
        .where(F.isnull("other_geometry") | covers_vertices)
        .select("area_id", "rank", "country", "parent", "copies")
        .unionByName(
            children.rows.select("area_id", "rank", "country"), allowMissingColumns=True
        )
        .groupBy("area_id", "rank", "country")
        .agg(F.min("parent").alias("closest"), F.sum("copies").alias("candidates"))
        .selectExpr(
            "area_id",
            f"{subtype_from_rank_sql('rank')} AS subtype",
            "closest.area_id AS parent_id",
            f"{subtype_from_rank_sql('-closest.breadth')} AS parent_subtype",
            "int(nvl(candidates, 0)) AS candidate_count",
            "country = closest.country AS same_country",
        )
    )


def division_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Find land areas of the same subtype that share edges, with their shared border length.

    Adjacent areas share exact vertices, so this is an equi-join on edges. Identical geometries
    are deduplicated to one ``shape`` for the join, then expanded back to individual areas.
    """
    areas = with_group_aggregates(
        inputs.rows(spark, source, DIVISION_AREAS)
        .where("class = 'land' AND subtype IS NOT NULL AND geometry IS NOT NULL")
        .selectExpr(
            "id", "subtype", "geometry", "subtype || sha2(geometry, 256) AS digest"
        ),
        "digest",
        F.min("id").alias("shape"),
        F.count("*").alias("copies"),
    )
    edge_key = ["subtype", *describe.EDGE_TYPE.names]
    edges = Lookup(
        areas.where("id = shape").select(
            "subtype", "shape", "copies", F.inline(describe.border_edges("geometry"))
        )
    )
    join_condition = F.expr("shape < facing OR (shape = facing AND copies > 1)")
    edge_length = sphere.great_circle_sql(*describe.EDGE_TYPE.names)
    borders = (
        edges.join(
            edges.rows.selectExpr(*edge_key, "shape AS facing"),
            edge_key,
            condition=join_condition,
        )
        .groupBy("subtype", "shape", "facing")
        .agg(
            F.count("*").alias("shared_edges"),
            F.expr(f"sum({edge_length}) AS border_m"),
        )
    )

    border_columns = ["subtype", "shared_edges", "border_m"]
    area_ids = Lookup(areas.select("shape", "id"))
    area_borders = area_ids.join(borders, ["shape"]).selectExpr(
        *border_columns, "id AS first", "shape = facing AS twins", "facing AS shape"
    )
    pairs = area_ids.join(
        area_borders, ["shape"], condition=F.expr("NOT twins OR first < id")
    )
    return pairs.selectExpr(
        "least(first, id) AS area_a", "greatest(first, id) AS area_b", *border_columns
    )
