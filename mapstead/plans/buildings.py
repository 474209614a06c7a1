"""Building jobs: heights, contained places, duplicate footprints, blocks and building stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions import boxes
from mapstead.functions.batch import with_column_once
from mapstead.functions.geometry import describe, overlay
from mapstead.model.layers import BUILDINGS, PLACES
from mapstead.operators import spatial, touching
from mapstead.operators.copies import get_distinct_geometries, deduplicate_with_counts
from mapstead.operators.skew import with_group_aggregates
from mapstead.plans.divisions import read_land_areas, aggregate_per_area
from mapstead.sources import inputs
from mapstead.sources.inputs import Source
from mapstead.workspace import materialize

FLOOR_HEIGHT_M = 3.0


def read_building_points(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    """Read buildings that have a valid bbox, adding its centre as ``lon`` and ``lat``."""
    buildings = inputs.rows(spark, source, BUILDINGS).where(boxes.is_valid("bbox"))
    return buildings.select(*map(F.expr, columns), *boxes.centre_columns("bbox"))


def _read_footprints(spark: SparkSession, source: Source) -> DataFrame:
    buildings = inputs.rows(spark, source, BUILDINGS).where(boxes.is_valid("bbox"))
    return buildings.select("id", "bbox", "geometry")


def building_vertical_extent(
    spark: SparkSession, source: Source, floor_height_m: float = FLOOR_HEIGHT_M
) -> DataFrame:
    """Compute each building's base and top for 3D display, using floors if heights are missing."""
    heights = inputs.rows(spark, source, BUILDINGS).selectExpr(
        "id",
        "nanvl(min_height, NULL) AS base",
        "nanvl(height, NULL) AS height",
        f"min_floor * {floor_height_m}D AS floors_base",
        f"num_floors * {floor_height_m}D AS floors_height",
        f"num_floors_underground * {floor_height_m}D AS depth_m",
    )
    return heights.selectExpr(
        "id",
        "coalesce(base, floors_base, 0D) AS base_m",
        "nvl2(base, 'min_height', nvl2(floors_base, 'min_floor', 'ground')) AS base_source",
        "nvl(height, floors_height) AS height_m",
        "nvl2(height, 'height', nvl2(floors_height, 'num_floors', 'unknown')) AS height_source",
        "coalesce(base, floors_base, 0D) + nvl(height, floors_height) AS top_m",
        "depth_m",
    )


BUILDING_VERTICAL_EXTENT_SQL = """
    SELECT id,
           CASE WHEN NOT isnan(min_height) THEN min_height
                ELSE coalesce(min_floor::DOUBLE * 3, 0) END AS base_m,
           CASE WHEN NOT isnan(min_height) THEN 'min_height'
                WHEN min_floor IS NOT NULL THEN 'min_floor' ELSE 'ground' END AS base_source,
           CASE WHEN NOT isnan(height) THEN height ELSE num_floors::DOUBLE * 3 END AS height_m,
           CASE WHEN NOT isnan(height) THEN 'height'
                WHEN num_floors IS NOT NULL THEN 'num_floors' ELSE 'unknown' END AS height_source,
           base_m + height_m AS top_m, num_floors_underground::DOUBLE * 3 AS depth_m
    FROM raw_buildings"""


def places_in_buildings(spark: SparkSession, source: Source) -> DataFrame:
    """Join places to the footprints they intersect and add the place count per building."""
    places = inputs.rows(spark, source, PLACES).selectExpr(
        "id AS place_id", "basic_category", "bbox", "geometry"
    )
    buildings = inputs.rows(spark, source, BUILDINGS).selectExpr(
        "id AS building_id", "class AS building_class", "bbox", "geometry"
    )
    columns = "place_id", "building_id", "basic_category", "building_class"
    pairs = materialize(spatial.spatial_join(buildings, places).select(*columns))
    with_counts = with_group_aggregates(
        pairs, "building_id", F.count("*").alias("building_places")
    )
    return with_counts.select(*columns, "building_places")


def overlapping_buildings(
    spark: SparkSession, source: Source, min_overlap: float = 0.5
) -> DataFrame:
    """Find duplicate footprints: pairs with intersection over union of at least ``min_overlap``.

    Self-intersecting footprints are excluded because their area is unreliable.
    """
    footprints = spatial.ShapeSet(
        spatial.usable(_read_footprints(spark, source)).where("dimension = 2")
    )
    pairs = footprints.candidate_pairs(boxes.intersects("bbox", "other_bbox"))
    geometry_cols = "geometry", "other_geometry"
    scored = with_column_once(
        pairs, "overlap", overlay.intersection_over_union(*geometry_cols)
    )
    matches = scored.where(f"overlap >= {min_overlap}D AND overlap > 0")
    return (
        with_column_once(
            matches, "crossings", F.array(*map(describe.ring_crossings, geometry_cols))
        )
        .where(
            "forall(crossings, found -> found.crossings_within + found.crossings_between = 0)"
        )
        .selectExpr("id AS id_a", "other_id AS id_b", "overlap")
    )


def building_blocks(spark: SparkSession, source: Source) -> DataFrame:
    """Find blocks of two or more touching or overlapping buildings, with their size and extent."""
    footprints = spatial.ShapeSet(
        deduplicate_with_counts(_read_footprints(spark, source))
    )
    links = touching.build_connectivity_links(footprints)
    return (
        touching.with_component(footprints.rows.select("id", "copies", "bbox"), links)
        .groupBy("component")
        .agg(
            F.min("id").alias("block_id"),
            F.sum("copies").alias("building_count"),
            *boxes.bounds_aggregates("bbox"),
        )
        .where("building_count > 1")
        .drop("component")
    )


def division_building_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate building count, footprint area and volume per land area, by building centre."""
    height = f"""CASE WHEN height > 0 AND height < double('inf') THEN height
                      WHEN num_floors > 0 THEN num_floors * {FLOOR_HEIGHT_M}D END AS height"""
    buildings = read_building_points(spark, source, height, "geometry")
    buildings = buildings.withColumn("footprint", describe.polygon_area_m2("geometry"))
    areas = read_land_areas(spark, source)
    return aggregate_per_area(
        areas,
        spatial.PointLocator(get_distinct_geometries(areas)).covering(
            buildings.drop("geometry")
        ),
        building_count="count(footprint)",
        footprint_m2="sum(footprint)",
        with_height="count(footprint * height)",
        volume_m3="sum(footprint * height)",
    )
