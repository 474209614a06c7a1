"""Water feature analyses, including spatial joins with places, buildings and division areas."""

from operator import call

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapstead.functions import boxes, points
from mapstead.functions.batch import with_struct_fields
from mapstead.functions.geometry import describe, overlay
from mapstead.model.layers import BUILDINGS, PLACES, WATER
from mapstead.operators import spatial
from mapstead.operators.copies import get_distinct_geometries, deduplicate_with_counts
from mapstead.operators.grid import box_join
from mapstead.operators.skew import Lookup
from mapstead.plans.buildings import read_building_points
from mapstead.plans.divisions import read_land_areas, aggregate_per_area
from mapstead.plans.geocoding import localities
from mapstead.sources import inputs
from mapstead.sources.inputs import Source
from mapstead.workspace import run_concurrently, materialize

IS_INLAND = "subtype NOT IN ('ocean', 'physical')"

IS_OPEN_WATER = """subtype IN ('ocean', 'river', 'stream', 'canal', 'lake', 'reservoir')
    AND is_intermittent IS NOT TRUE"""

WATER_KIND = """CASE WHEN subtype IS NULL THEN 'unknown'
               WHEN subtype = 'ocean' THEN 'ocean_area'
               WHEN subtype != 'physical' THEN 'inland'
               WHEN class IN ('ocean', 'sea') THEN 'sea_label'
               ELSE 'physical_other' END"""

EXTRACTED_TAGS = ("natural", "waterway", "intermittent", "width")

# Distances within this tolerance are treated as equal. Ties are broken by the smallest id.
TIE_TOLERANCE_M = 0.001


def _read_water(
    spark: SparkSession, source: Source, condition: str, *columns: str
) -> DataFrame:
    """Read the deduplicated water features that match a filter condition."""
    water = inputs.rows(spark, source, WATER).where(condition)
    water = inputs.deduplicate_features(
        WATER, water.select("id", "bbox", "geometry", *columns)
    )
    return water.withColumnRenamed("id", "water_id")


def water_kinds(spark: SparkSession, source: Source) -> DataFrame:
    """Classify water features (ocean area, sea label, inland, etc.) and add sea label positions."""
    water = points.with_position(inputs.rows(spark, source, WATER)).withColumn(
        "kind", F.expr(WATER_KIND)
    )
    is_label = (F.col("kind") == "sea_label") & points.is_valid_position()
    label_coords = (
        F.when(is_label, F.col(axis)).alias(f"label_{axis}") for axis in ("lon", "lat")
    )
    name = F.expr("names.primary AS name")
    classified = water.select(
        "id", "kind", name, *label_coords, "is_salt", "is_intermittent"
    )
    return inputs.deduplicate_features(WATER, classified)


def water_tag_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Extract selected source tags of each water feature into columns, without parsing them."""
    tags = inputs.rows(spark, source, WATER).selectExpr(
        "id",
        "class",
        *(f"source_tags['{key}'] AS tag_{key}" for key in EXTRACTED_TAGS),
        "map_contains_key(source_tags, 'width') IS TRUE AS has_width",
        "greatest(size(source_tags), 0) AS tag_count",
    )
    return inputs.deduplicate_features(WATER, tags)


WATER_TAG_LOOKUP_SQL = """
    SELECT DISTINCT id, class,
           source_tags['natural'] AS tag_natural, source_tags['waterway'] AS tag_waterway,
           source_tags['intermittent'] AS tag_intermittent, source_tags['width'] AS tag_width,
           coalesce(map_contains(source_tags, 'width'), false) AS has_width,
           coalesce(cardinality(source_tags), 0)::INT AS tag_count
    FROM raw_water"""


def buildings_on_water(spark: SparkSession, source: Source) -> DataFrame:
    """Pair buildings and water features by bbox overlap, and flag intersecting geometries.

    The bbox and geometry tests are separate joins, so the many buildings inside a sea's bbox are
    never joined to its geometry. Footprints are decoded once and shared by both joins; the bbox
    join omits the geometry column.
    """
    buildings = inputs.rows(spark, source, BUILDINGS).where(boxes.is_valid("bbox"))
    buildings = spatial.Probes.of(
        buildings.selectExpr("id AS building_id", "bbox", "geometry")
    )
    water = _read_water(spark, source, "true", "subtype")
    water_boxes = water.select(
        "water_id",
        "subtype",
        F.col("bbox").alias("water"),
        describe.extent("geometry").isNotNull().alias("water_usable"),
    )

    def join_on_bbox() -> DataFrame:
        building_boxes = buildings.rows.selectExpr(
            "building_id", "bbox", "dimension IS NOT NULL AS usable"
        )
        return box_join(building_boxes, "bbox", water_boxes, "water")

    def join_on_geometry() -> Lookup:
        pairs = spatial.spatial_join(buildings, water.drop("subtype"))
        return Lookup(pairs.selectExpr("building_id", "water_id", "true AS met"))

    bbox_matches, geometry_matches = run_concurrently(
        spark, call, (join_on_bbox, join_on_geometry)
    )
    return geometry_matches.join(
        bbox_matches, ["building_id", "water_id"], "left"
    ).selectExpr(
        "building_id",
        "water_id",
        "subtype AS water_subtype",
        "IF(usable AND water_usable, met IS NOT NULL, NULL) AS intersects",
    )


def water_by_division(spark: SparkSession, source: Source) -> DataFrame:
    """Count the inland water points, lines and polygons that intersect each land area."""
    areas = read_land_areas(spark, source)
    water = _read_water(spark, source, IS_INLAND, "is_intermittent").drop("water_id")
    return aggregate_per_area(
        areas,
        spatial.spatial_join(water, get_distinct_geometries(areas)),
        point_count="count_if(dimension = 0)",
        line_count="count_if(dimension = 1)",
        polygon_count="count_if(dimension = 2)",
        intermittent_count="count_if(is_intermittent)",
    )


def water_overlay_localities(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of each river's length and each lake's area inside each locality."""
    water = spatial.Probes.of(_read_water(spark, source, IS_INLAND)).where(
        "dimension > 0"
    )
    areas = read_land_areas(spark, source).where("subtype = 'locality'").drop("subtype")
    pairs = spatial.find_box_candidate_pairs(water, areas).where("other_dimension = 2")
    return (
        with_struct_fields(pairs, overlay.overlay_polygon("geometry", "other_geometry"))
        .where("meets OR other_geometry IS NULL")
        .selectExpr(
            "area_id",
            "water_id",
            "dimension",
            "try_divide(IF(other_geometry IS NULL, size, size_inside), size) AS inside_share",
        )
    )


def nearest_water(
    spark: SparkSession, source: Source, reach_m: float = 1000.0
) -> DataFrame:
    """Find each place's nearest water within ``reach_m``, by distance to its edge (0 if inside)."""
    places = inputs.rows(spark, source, PLACES).selectExpr("id AS place_id", "geometry")
    places = points.extract_valid_points(places)
    water = deduplicate_with_counts(
        inputs.rows(spark, source, WATER).select("id", "geometry")
    )
    candidates = spatial.PointLocator(
        water.drop("copies"), reach_m + TIE_TOLERANCE_M
    ).within_reach(places)
    # All candidates tied for nearest fall in the first two distance buckets. Spark applies this
    # rank limit before the shuffle.
    place_window = Window.partitionBy("place_id")
    bucket_rank = F.dense_rank().over(
        place_window.orderBy(F.floor(F.col("distance_m") / (2 * TIE_TOLERANCE_M)))
    )
    is_nearest = f"least_m <= {reach_m}D AND distance_m <= least_m + {TIE_TOLERANCE_M}D"
    nearest = (
        candidates.select("place_id", "id", "distance_m", bucket_rank.alias("band"))
        .where("band <= 2")
        .withColumn("least_m", F.min("distance_m").over(place_window))
        .where(is_nearest)
        .groupBy("place_id")
        .agg(F.min("id").alias("water_id"), F.min("distance_m").alias("distance_m"))
    )
    return places.select("place_id").join(nearest, "place_id", "left")


def waterside_buildings(
    spark: SparkSession, source: Source, reach_m: float = 50.0
) -> DataFrame:
    """Count each locality's buildings, and those within ``reach_m`` of permanent open water."""
    buildings = read_building_points(spark, source, "id").where(
        points.is_valid_position()
    )
    water = (
        inputs.rows(spark, source, WATER)
        .where(IS_OPEN_WATER)
        .select("geometry")
        .distinct()
    )
    waterside = spatial.PointLocator(water, reach_m).within_reach(buildings)
    waterside = materialize(waterside.select(*buildings.columns).distinct())
    flagged = buildings.withColumn("wet", F.lit(False)).union(
        waterside.withColumn("wet", F.lit(True))
    )
    areas = localities(spark, source)
    return aggregate_per_area(
        areas,
        spatial.PointLocator(get_distinct_geometries(areas)).covering(
            flagged.drop("id")
        ),
        building_count="count_if(NOT wet)",
        waterside_count="count_if(wet)",
    )
