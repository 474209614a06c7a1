"""Crosswalk between the areas of consecutive releases, for reapportioning statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions.batch import with_column_once
from mapstead.functions.geometry import overlay
from mapstead.operators import spatial
from mapstead.operators.copies import hash_key
from mapstead.operators.skew import Lookup
from mapstead.plans.buildings import read_building_points
from mapstead.sources import inputs
from mapstead.sources.inputs import Source
from mapstead.workspace import materialize

RELEASES = {"old": "raw_division_areas", "new": "raw_division_areas_next"}

# Overlaps up to this fraction of the smaller area are treated as slivers and ignored.
SLIVER_THRESHOLD = 1e-6


def _compute_area_overlaps(geometries: DataFrame) -> DataFrame:
    """Return overlapping ``old`` and ``new`` geometries of the same subtype, with overlap ratios.

    Most geometries are unchanged between releases, so those pairs skip the overlay.
    """
    old = geometries.where("in_old").selectExpr(
        "outline AS old", "subtype", "size AS old_size", "geometry", "envelope"
    )
    new = geometries.where("in_new").selectExpr(
        "outline AS new", "subtype AS new_subtype", "size AS new_size", "geometry"
    )
    is_contained = F.expr("old = new OR other_geometry IS NULL")
    overlay_result = overlay.overlay_polygon(
        *(F.when(~is_contained, F.col(c)) for c in ("geometry", "other_geometry"))
    )
    overlap_area = F.when(is_contained, F.col("old_size")).otherwise(
        overlay_result["size_inside"]
    )
    return (
        with_column_once(
            spatial.find_candidate_pairs(old, new, F.expr("subtype = new_subtype")),
            "shared",
            overlap_area,
        )
        .where(f"shared > {SLIVER_THRESHOLD}D * least(old_size, new_size)")
        .selectExpr(
            "old",
            "new",
            "subtype",
            *(
                f"least(1, shared / {release}_size) AS {release}_share"
                for release in RELEASES
            ),
        )
    )


def _count_shared_buildings(geometries: DataFrame, buildings: DataFrame) -> DataFrame:
    """Count the buildings in the intersection of each pair of ``old`` and ``new`` geometries.

    Buildings covered by the same geometries are pre-aggregated before exploding into pairs.
    """
    polygons = geometries.selectExpr(
        "outline", "subtype", "in_old", "in_new", "envelope AS bbox", "geometry"
    )
    covering_keys = (
        F.expr(
            f"sort_array(collect_list(IF(in_{release}, outline, NULL))) AS {release}"
        )
        for release in RELEASES
    )
    return (
        spatial.PointLocator(polygons)
        .covering(buildings)
        .groupBy("id", "subtype")
        .agg(*covering_keys)
        .groupBy("old", "new")
        .count()
        .withColumn("old", F.explode("old"))
        .withColumn("new", F.explode("new"))
        .groupBy("old", "new")
        .agg(F.sum("count").alias("building_count"))
    )


def division_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Map each land area to the overlapping areas of the same subtype in the next release.

    Returns one row per pair, with the overlap as a fraction of each area and the number of
    buildings whose bounding box centre is in both. Identical geometries are processed only once.
    """

    def read_areas(release: str) -> DataFrame:
        land_areas = inputs.table(spark, source, RELEASES[release])
        land_areas = land_areas.where("class = 'land' AND subtype IS NOT NULL")
        geometry_key = hash_key("subtype", "sha2(geometry, 256)").alias("outline")
        return land_areas.select(
            "id", geometry_key, "subtype", "geometry", F.lit(release).alias("side")
        )

    distinct_geometries = (
        read_areas("old")
        .union(read_areas("new"))
        .groupBy("outline", "subtype", "geometry")
        .agg(
            *(
                F.expr(f"bool_or(side = '{release}') AS in_{release}")
                for release in RELEASES
            )
        )
    )
    polygon_area = overlay.overlay_polygon("geometry", F.lit(None).cast("binary"))[
        "size"
    ]
    polygons = spatial.usable(distinct_geometries).where("dimension = 2")
    geometries = materialize(
        with_column_once(polygons, "size", polygon_area).where("size > 0")
    )

    building_counts = Lookup(
        _count_shared_buildings(geometries, read_building_points(spark, source, "id"))
    )
    pairs = building_counts.join(
        _compute_area_overlaps(geometries), list(RELEASES), "left"
    )
    for release in RELEASES:
        area_ids = Lookup(
            read_areas(release).selectExpr(
                f"outline AS {release}", f"id AS {release}_id"
            )
        )
        pairs = area_ids.join(materialize(pairs), [release])
    metric_columns = (
        "old_share",
        "new_share",
        "nvl(building_count, 0) AS building_count",
    )
    return pairs.selectExpr("old_id", "new_id", "subtype", *metric_columns)
