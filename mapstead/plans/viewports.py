"""Batch queries over map viewports: visible buildings, place search and clipped water."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions import boxes
from mapstead.functions.batch import with_struct_fields
from mapstead.functions.geometry.overlay import overlay_box
from mapstead.model.layers import BUILDINGS, PLACES, WATER
from mapstead.operators import spatial
from mapstead.operators.copies import hash_key
from mapstead.operators.grid import box_join
from mapstead.operators.ranking import top_per_group, with_row_number
from mapstead.operators.skew import Lookup, with_group_aggregates
from mapstead.plans import statements
from mapstead.plans.places import IS_NOT_PERMANENTLY_CLOSED, confidence_sort_order
from mapstead.settings import POINTS_PER_CELL
from mapstead.sources import inputs
from mapstead.sources.inputs import Source
from mapstead.workspace import materialize


def _read_viewports(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    viewports_df = inputs.table(spark, source, "viewports")
    return viewports_df.selectExpr(
        "viewport_id", f"{boxes.FLAT_BOX_SQL} AS view", *columns
    )


def viewport_display_list(spark: SparkSession, source: Source) -> DataFrame:
    """List each viewport's above-ground buildings, numbered in draw order: by level, then id."""
    buildings_df = (
        inputs.rows(spark, source, BUILDINGS)
        .where("is_underground IS NOT TRUE")
        .selectExpr("id AS building_id", "nvl(level, 0) AS level", "bbox")
    )
    visible_df = box_join(buildings_df, "bbox", _read_viewports(spark, source), "view")
    visible_df = visible_df.select("viewport_id", "building_id", "level")
    ranked_df = with_row_number(
        visible_df, ["viewport_id"], ["level", "building_id"], "position"
    )
    return ranked_df.selectExpr(*visible_df.columns, "int(position) AS draw_order")


VIEWPORT_DISPLAY_LIST_SQL = f"""
    SELECT viewport_id, id AS building_id, coalesce(b.level, 0) AS level,
           row_number() OVER (PARTITION BY viewport_id ORDER BY coalesce(b.level, 0), id)::INT
               AS draw_order
    FROM viewports v JOIN raw_buildings b ON {statements.overlaps_window("bbox", "v")}
    WHERE {statements.is_valid_box("bbox")} AND {statements.is_valid_box("v")} AND is_underground IS NOT TRUE"""


def _prune_search_candidates(places_df: DataFrame, results: int) -> DataFrame:
    """Where many places share a bbox, keep only the top ``results`` per category hierarchy.

    Places with the same bbox and hierarchy match the same searches, so lower-ranked ones can never
    appear in the results.
    """
    is_hot_key = F.col("count") > POINTS_PER_CELL(places_df.sparkSession)
    hot_bboxes = Lookup(
        places_df.groupBy("bbox").count().where(is_hot_key).drop("count")
    )
    if hot_bboxes.is_empty:
        return places_df
    skewed_df = hot_bboxes.join(places_df, ["bbox"], "left_semi")
    top_places_df = top_per_group(
        skewed_df, ["bbox", "hierarchy"], confidence_sort_order(), results
    )
    return hot_bboxes.join(places_df, ["bbox"], "left_anti").unionByName(
        materialize(top_places_df.drop("rank"))
    )


def viewport_place_search(
    spark: SparkSession, source: Source, results: int = 10
) -> DataFrame:
    """Return the highest-confidence places under each viewport's taxonomy node.

    Names use the viewport's language where available. Identical queries, such as those from a
    start page, are deduplicated and evaluated once.
    """
    places_df = (
        inputs.rows(spark, source, PLACES)
        .where(F.expr(IS_NOT_PERMANENTLY_CLOSED) & boxes.is_valid("bbox"))
        .select(
            "id",
            "confidence",
            "taxonomy.hierarchy",
            "names.primary",
            "names.common",
            "bbox",
        )
    )
    viewports_df = _read_viewports(spark, source, "lang", "category")
    viewports_df = viewports_df.withColumn(
        "question", hash_key("view", "lang", "category")
    )
    viewports_df = with_group_aggregates(
        viewports_df, "question", F.min("viewport_id").alias("search")
    )
    searches_df = viewports_df.where("viewport_id = search").drop(
        "viewport_id", "question"
    )

    in_category = F.expr("category IS NULL OR array_contains(hierarchy, category)")
    matches_df = box_join(
        _prune_search_candidates(places_df, results),
        "bbox",
        searches_df,
        "view",
        in_category,
    ).selectExpr(
        "search", "id", "confidence", "nvl(common[lang], `primary`) AS display_name"
    )
    ranked_df = top_per_group(matches_df, ["search"], confidence_sort_order(), results)
    viewport_lookup = Lookup(viewports_df.select("search", "viewport_id"))
    return viewport_lookup.join(
        ranked_df if viewport_lookup.is_small else materialize(ranked_df), ["search"]
    ).selectExpr("viewport_id", "rank", "id AS place_id", "confidence", "display_name")


VIEWPORT_PLACE_SEARCH_SQL = f"""
    SELECT viewport_id,
           row_number() OVER (PARTITION BY viewport_id
               ORDER BY nullif(confidence, 'NaN'::DOUBLE) DESC NULLS LAST, id)::INT AS rank,
           id AS place_id, confidence, coalesce(names.common[lang], names."primary") AS display_name
    FROM viewports v JOIN raw_places ON {statements.overlaps_window("bbox", "v")}
    WHERE {statements.is_valid_box("bbox")} AND {statements.is_valid_box("v")}
      AND operating_status IS DISTINCT FROM 'permanently_closed'
      AND (category IS NULL OR list_contains(taxonomy.hierarchy, category))
    QUALIFY rank <= 10"""


def viewport_water_clip(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the planar length or area of water lines and polygons clipped to each viewport."""
    viewports_df = _read_viewports(spark, source).selectExpr(
        "viewport_id", "view AS bbox", "view AS envelope"
    )
    water_df = inputs.features(spark, source, WATER, "bbox", "geometry")
    candidates_df = spatial.find_box_candidate_pairs(viewports_df, water_df).where(
        "other_dimension > 0"
    )
    viewport_area_sql = "(bbox.xmax - bbox.xmin) * (bbox.ymax - bbox.ymin)"
    return (
        with_struct_fields(candidates_df, overlay_box("other_geometry", "bbox"))
        .where("meets OR other_geometry IS NULL")
        .selectExpr(
            "viewport_id",
            "id AS water_id",
            "other_dimension AS dimension",
            f"IF(other_geometry IS NULL, {viewport_area_sql}, size_inside) AS clipped_size",
        )
    )
