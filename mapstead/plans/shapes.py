"""Per-feature geometry jobs: profiling, measurement, labelling, simplification and repair.

These are plain scans. For layers that can contain duplicates, the small results are deduplicated
rather than the geometry.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions import boxes
from mapstead.functions.batch import with_column_once, with_struct_fields
from mapstead.functions.geometry import describe, repair
from mapstead.functions.geometry.simplify import make_simplify_udf
from mapstead.model.layers import (
    DIVISION_AREAS,
    LAYERS,
    SHAPE_LAYERS,
    SRID,
    WATER,
    LayerSpec,
)
from mapstead.operators.redrawing import redrawn
from mapstead.sources import inputs
from mapstead.sources.inputs import Source


def _describe_geometries(
    spark: SparkSession,
    source: Source,
    layers: Iterable[LayerSpec],
    fields: Column,
    condition: str = "true",
) -> DataFrame:
    """Return ``layer``, ``id`` and a geometry function's fields, filtered by ``condition``."""

    def describe_layer(layer: LayerSpec) -> DataFrame:
        df = inputs.rows(spark, source, layer).select("id", "geometry")
        return inputs.deduplicate_features(
            layer, with_struct_fields(df, fields).drop("geometry").where(condition)
        )

    return inputs.union_layers(describe_layer, layers)


def geometry_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report each feature's WKB status and, if usable, its type, size and computed envelope."""
    return _describe_geometries(
        spark, source, LAYERS, describe.profile("geometry")
    ).selectExpr(
        "layer",
        "id",
        "status",
        "geometry_type",
        f"IF(status = 'ok', {SRID}, NULL) AS srid",
        "member_count",
        "ring_count",
        "vertex_count",
        *(f"envelope.{field}" for field in boxes.BBOX_FIELDS),
    )


def geometry_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each usable geometry's area in square metres and length or perimeter in metres."""
    measures = describe.measures("geometry")
    return _describe_geometries(
        spark, source, SHAPE_LAYERS, measures, "area_m2 IS NOT NULL"
    )


def self_crossing_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Find self-intersecting polygons, whose crossing edges make areas and overlays unreliable."""
    has_crossings = "crossings_within + crossings_between > 0"
    return _describe_geometries(
        spark, source, SHAPE_LAYERS, describe.ring_crossings("geometry"), has_crossings
    )


def polygon_label_points(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the centroid and an interior label point for each water body and division area."""
    points = describe.label_points("geometry")
    return _describe_geometries(
        spark, source, (WATER, DIVISION_AREAS), points, "label_lon IS NOT NULL"
    )


def _polygon_wkt(coords_col: str) -> Column:
    """Format a polygon's ``describe.COORDINATES_TYPE`` column as full-precision WKT."""

    def wkt_list_sql(array_sql: str, element_name: str, element_sql: str) -> str:
        joined_sql = (
            f"array_join(transform({array_sql}, {element_name} -> {element_sql}), ', ')"
        )
        return f"IF(size({array_sql}) = 0, 'EMPTY', '(' || {joined_sql} || ')')"

    def polygon_sql(rings: str) -> str:
        return wkt_list_sql(
            rings, "ring", wkt_list_sql("ring", "xy", "xy[0] || ' ' || xy[1]")
        )

    members = f"{coords_col}.members"
    return F.expr(
        f"""IF({coords_col}.multi, 'MULTIPOLYGON ' || {wkt_list_sql(members, "rings", polygon_sql("rings"))},
               'POLYGON ' || {polygon_sql(f"{members}[0]")})"""
    )


def simplify_division_areas(
    spark: SparkSession, source: Source, tolerance: float = 0.01
) -> DataFrame:
    """Simplify land boundaries for small-scale maps, staying within ``tolerance`` degrees."""
    areas_df = inputs.rows(spark, source, DIVISION_AREAS).where("is_land")
    return (
        with_struct_fields(areas_df, make_simplify_udf(tolerance)("geometry"))
        .where("vertices_before IS NOT NULL")
        .select(
            "id",
            "vertices_before",
            "vertices_after",
            _polygon_wkt("outline").alias("wkt"),
        )
    )


def repair_polygons(spark: SparkSession, source: Source) -> DataFrame:
    """Repair invalid polygons, returning each one's defects, outcome and new geometry.

    Rings are closed and split at every crossing, and the boundary is rebuilt around the area that
    lies inside an exterior ring and outside its holes. Each result is revalidated: ``outcome`` is
    ``repaired``, ``collapsed`` if no area remains, or ``still_faulty``.
    """

    def find_invalid_polygons(layer: LayerSpec) -> DataFrame:
        df = inputs.rows(spark, source, layer).select("id", "geometry")
        checked_df = with_column_once(df, "defects", repair.polygon_defects("geometry"))
        return inputs.deduplicate_features(layer, checked_df.where("size(defects) > 0"))

    repaired_df = redrawn(inputs.union_layers(find_invalid_polygons, SHAPE_LAYERS))
    checks = F.struct(
        repair.polygon_defects("repaired").alias("remaining"),
        describe.profile("repaired").alias("result"),
        describe.polygon_area_m2("repaired").alias("area_m2"),
    )
    outcome_sql = "nvl2(repaired, IF(size(remaining) = 0, 'repaired', 'still_faulty'), 'collapsed')"
    return with_struct_fields(
        repaired_df.withColumnRenamed("geometry", "repaired"), checks
    ).selectExpr(
        "layer",
        "id",
        "array_join(defects, ',') AS defects",
        f"{outcome_sql} AS outcome",
        *(f"result.{name}" for name in ("geometry_type", "ring_count", "vertex_count")),
        "area_m2",
        "repaired AS geometry",
    )
