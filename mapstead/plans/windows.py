"""Filter and count features in query windows and search areas, by bbox and by exact geometry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions import boxes
from mapstead.functions.batch import with_struct_fields
from mapstead.functions.boxes import Box
from mapstead.functions.geometry import relate
from mapstead.model.layers import DIVISION_AREAS, PLACES, WATER, LayerSpec
from mapstead.operators import spatial
from mapstead.operators.grid import box_join
from mapstead.plans import statements
from mapstead.plans.landing import REGION, flatten_box
from mapstead.plans.quality import BOX_TOLERANCE
from mapstead.sources import inputs
from mapstead.sources.inputs import Source

CENTRAL_WINDOW = Box(xmin=5.0, ymin=45.0, xmax=15.0, ymax=52.0)
WIDE_WINDOW = Box(xmin=0.0, ymin=44.0, xmax=20.0, ymax=56.0)

# Outward rounding cannot explain a bbox that extends this far (about 100 metres) past its geometry.
OVERSIZE_DEGREES = 0.001


def box_window_places(
    spark: SparkSession, source: Source, window: Box = CENTRAL_WINDOW
) -> DataFrame:
    """Return the places whose bbox intersects a window, using Parquet predicate pushdown."""
    return (
        flatten_box(inputs.rows(spark, source, PLACES))
        .where(boxes.intersects_unvalidated(boxes.FLAT_BOX_SQL, window.sql))
        .selectExpr("id", "names.primary AS name", "basic_category", *boxes.BBOX_FIELDS)
    )


BOX_WINDOW_PLACES_SQL = f"""
    SELECT id, names."primary" AS name, basic_category, {statements.flat_box_columns("bbox")}
    FROM raw_places WHERE {statements.overlaps_window("bbox", CENTRAL_WINDOW)}"""


def intersects_window(
    spark: SparkSession, source: Source, window: Box = WIDE_WINDOW
) -> DataFrame:
    """Return the water and division areas whose geometry intersects a window, ignoring the bbox."""

    def find_intersecting(layer: LayerSpec) -> DataFrame:
        relation = relate.box_relation("geometry", F.expr(window.sql))
        matches = with_struct_fields(inputs.rows(spark, source, layer), relation).where(
            "intersects"
        )
        return inputs.deduplicate_features(
            layer, matches.select("id", "subtype", "is_within")
        )

    return inputs.union_layers(find_intersecting, (WATER, DIVISION_AREAS))


def region_filter_audit(
    spark: SparkSession, source: Source, region: Box = REGION
) -> DataFrame:
    """Count source rows and geometries intersecting the region, per layer and bbox filter outcome.

    Hits in the ``no_box`` and ``outside`` groups are features that landing drops due to a bad bbox.
    """
    outcome = (
        F.when(~boxes.is_complete("bbox"), "no_box")
        .when(~boxes.intersects("bbox", region.sql), "outside")
        .when(boxes.contains(region.sql, "bbox"), "inside")
        .otherwise("straddling")
    )
    intersects_region = relate.intersects_box("geometry", F.expr(region.sql))
    return (
        inputs.union_layers(
            lambda layer: inputs.rows(spark, source, layer).select("bbox", "geometry")
        )
        .select("layer", outcome.alias("outcome"), intersects_region.alias("hit"))
        .groupBy("layer", "outcome")
        .agg(F.count("*").alias("row_count"), F.count_if("hit").alias("shape_hits"))
    )


def search_area_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count features per search area and layer, matched by bbox alone and by bbox plus geometry."""
    areas = inputs.table(spark, source, "search_areas").drop("name")
    features = inputs.union_layers(
        lambda layer: inputs.features(spark, source, layer, "bbox", "geometry")
    )
    windows = areas.selectExpr("area_id", "bbox AS window")
    bbox_matches = box_join(features.select("layer", "bbox"), "bbox", windows, "window")
    geometry_matches = spatial.spatial_join(features.drop("id"), areas)
    return (
        areas.select("area_id", inputs.explode_layers(), F.lit("none").alias("test"))
        .union(bbox_matches.selectExpr("area_id", "layer", "'box'"))
        .union(geometry_matches.selectExpr("area_id", "layer", "'exact'"))
        .groupBy("area_id", "layer")
        .agg(
            F.expr("count_if(test = 'box') AS box_hits"),
            F.expr("count_if(test = 'exact') AS exact_hits"),
        )
    )


def corrected_boxes(
    spark: SparkSession, source: Source, region: Box = REGION
) -> DataFrame:
    """Return the envelope of each usable geometry with an incorrect bbox, and the error's impact.

    Landing, clustering and file skipping all rely on the bbox alone. ``problem`` is ``invalid``,
    ``misplaced`` if the geometry extends outside the bbox, or ``oversized``. ``effect`` is ``lost``
    if the bbox wrongly excludes the feature from the region's table, ``stray`` if it wrongly
    includes it, and otherwise ``none``.
    """
    problem = (
        F.when(~boxes.is_valid("bbox"), "invalid")
        .when(~boxes.contains("bbox", "envelope", BOX_TOLERANCE), "misplaced")
        .when(~boxes.contains("envelope", "bbox", OVERSIZE_DEGREES), "oversized")
    )
    is_landed = boxes.intersects_unvalidated("bbox", region.sql).eqNullSafe(True)
    is_in_region = boxes.intersects("envelope", region.sql)
    effect = (
        F.when(is_landed == is_in_region, "none")
        .when(is_in_region, "lost")
        .otherwise("stray")
    )

    def compute_corrections(layer: LayerSpec) -> DataFrame:
        classified = spatial.usable(inputs.rows(spark, source, layer)).select(
            "id", problem.alias("problem"), effect.alias("effect"), "envelope.*"
        )
        return inputs.deduplicate_features(
            layer, classified.where("problem IS NOT NULL")
        )

    return inputs.union_layers(compute_corrections)
