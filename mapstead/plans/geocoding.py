"""Reverse geocoding of places to administrative areas, and reports derived from it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapstead.functions import boxes
from mapstead.functions.batch import with_column_once
from mapstead.functions.text import normalized_name
from mapstead.model.layers import BUILDINGS, DIVISION_AREAS, PLACES, LayerSpec
from mapstead.model.vocabulary import COUNTRY_CODE, DIVISION_SUBTYPES
from mapstead.operators import spatial
from mapstead.operators.copies import (
    replace_geometry_with_key,
    get_distinct_geometries,
    deduplicate_with_counts,
)
from mapstead.operators.ranking import top_per_group
from mapstead.operators.skew import Lookup
from mapstead.operators.spatial import Probes
from mapstead.plans import divisions
from mapstead.sources import inputs
from mapstead.sources.inputs import Source


def countries(spark: SparkSession, source: Source) -> DataFrame:
    """Read the territorial areas of countries and dependencies with their ``country`` code."""
    return (
        inputs.rows(spark, source, DIVISION_AREAS)
        .where(
            "is_territorial AND subtype IN ('country', 'dependency') AND country IS NOT NULL"
        )
        .select("country", "bbox", "geometry")
        .distinct()
    )


def localities(spark: SparkSession, source: Source) -> DataFrame:
    """Read the territorial areas of localities with their ``area_id``."""
    return (
        inputs.rows(spark, source, DIVISION_AREAS)
        .where("is_territorial AND subtype = 'locality'")
        .selectExpr("id AS area_id", "bbox", "geometry")
    )


def _read_places(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    places = inputs.rows(spark, source, PLACES)
    return places.selectExpr("id AS place_id", "bbox", "geometry", *columns)


def reverse_geocode_places(spark: SparkSession, source: Source) -> DataFrame:
    """Return every place with its country, region, locality and most specific area.

    A place on a border matches both areas; the smaller area id breaks the tie.
    """
    places = _read_places(spark, source)
    areas = (
        inputs.rows(spark, source, DIVISION_AREAS)
        .where("is_territorial")
        .selectExpr(
            "id AS area_id", f"{divisions.SUBTYPE_RANK} AS rank", "bbox", "geometry"
        )
    )
    ranks = {
        subtype: DIVISION_SUBTYPES.index(subtype) + 1
        for subtype in ("country", "region", "locality")
    }
    return (
        spatial.spatial_join(
            Probes.of_points(places), deduplicate_with_counts(areas, "area_id")
        )
        .select("place_id", "area_id", "rank", "copies")
        .unionByName(places.select("place_id"), allowMissingColumns=True)
        .groupBy("place_id")
        .agg(
            F.expr("int(nvl(sum(copies), 0)) AS match_count"),
            *(
                F.expr(
                    f"min(area_id) FILTER (WHERE rank = {rank}) AS {subtype}_area_id"
                )
                for subtype, rank in ranks.items()
            ),
            F.expr(
                "min(nvl2(rank, struct(-rank, area_id), NULL)).area_id AS finest_area_id"
            ),
            F.expr(f"{divisions.subtype_from_rank_sql('max(rank)')} AS finest_subtype"),
        )
    )


def address_country_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the country in each place's first address with its reverse-geocoded countries."""
    places = _read_places(
        spark, source, "upper(trim(get(addresses.country, 0))) AS stated_country"
    )
    places = places.where("stated_country IS NOT NULL")
    match_status = """CASE WHEN size(located) = 0 THEN 'unlocated'
                      WHEN array_contains(located, stated_country) THEN 'match'
                      ELSE 'mismatch' END"""
    return (
        spatial.spatial_join(Probes.of_points(places), countries(spark, source))
        .select("place_id", "stated_country", "country")
        .unionByName(
            places.select("place_id", "stated_country"), allowMissingColumns=True
        )
        .groupBy("place_id", "stated_country")
        .agg(F.sort_array(F.collect_set("country")).alias("located"))
        .selectExpr(
            "place_id",
            "stated_country",
            "IF(size(located) = 0, NULL, array_join(located, ',')) AS located_countries",
            f"{match_status} AS verdict",
        )
    )


def brand_presence(spark: SparkSession, source: Source) -> DataFrame:
    """Count places per brand and country, normalizing brand names to merge spelling variants."""
    branded_places = _read_places(
        spark,
        source,
        "brand.names.primary AS spelling",
        "brand.wikidata",
        "operating_status <=> 'open' AS is_open",
    ).where("spelling != ''")
    geocoded_places = (
        spatial.spatial_join(Probes.of_points(branded_places), countries(spark, source))
        .select("place_id", "country", "spelling", "wikidata", "is_open")
        .distinct()
    )
    return (
        with_column_once(geocoded_places, "brand", normalized_name("spelling"))
        .where("brand IS NOT NULL")
        .groupBy("brand", "country", "wikidata")
        .agg(F.count("*").alias("places"), F.count_if("is_open").alias("open"))
        .groupBy("brand", "country")
        .agg(
            F.sum("places").alias("place_count"),
            F.sum("open").alias("open_count"),
            F.expr(
                "min(nvl2(wikidata, struct(-places, wikidata), NULL)).wikidata AS wikidata"
            ),
        )
    )


def offshore_places(spark: SparkSession, source: Source) -> DataFrame:
    """Find places in territorial waters: inside a division's maritime area but not its land."""
    areas = inputs.rows(spark, source, DIVISION_AREAS).where(divisions.LAND_OR_MARITIME)
    geometries = areas.selectExpr(
        "id", "division_id", "subtype", "class = 'land' AS dry", "bbox", "geometry"
    )
    coastal_areas = divisions.find_coastal_divisions(areas).join(
        geometries, ["division_id"], "left_semi"
    )
    return (
        spatial.spatial_join(
            Probes.of_points(_read_places(spark, source)),
            deduplicate_with_counts(coastal_areas),
        )
        .groupBy("place_id", "division_id")
        .agg(
            F.max("dry").alias("on_land"),
            F.min(F.struct("id", "subtype")).alias("waters"),
        )
        .where("NOT on_land")
        .selectExpr(
            "place_id", "division_id", "waters.id AS maritime_id", "waters.subtype"
        )
    )


def division_top_categories(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Return each locality's most frequent place categories, with lift over their global share."""
    places = (
        _read_places(spark, source, "basic_category")
        .where("basic_category != ''")
        .drop("place_id")
    )
    global_counts = Lookup(
        places.groupBy("basic_category").count(), places=F.sum("count")
    )
    areas = localities(spark, source)
    area_total = F.sum("place_count").over(Window.partitionBy("outline"))
    local_counts = (
        spatial.spatial_join(Probes.of_points(places), get_distinct_geometries(areas))
        .groupBy("outline", "basic_category")
        .agg(F.count("*").alias("place_count"))
        .withColumn("share", F.col("place_count") / area_total)
    )
    top_categories = top_per_group(
        local_counts, ["outline"], [F.desc("place_count"), "basic_category"], count
    )
    lift = F.col("share") / (F.col("count") / global_counts.metrics["places"])
    category_stats = Lookup(
        global_counts.join(top_categories, ["basic_category"]).withColumn("lift", lift)
    )
    return category_stats.join(replace_geometry_with_key(areas), ["outline"]).select(
        "area_id", "rank", "basic_category", "place_count", "share", "lift"
    )


def contested_ground(spark: SparkSession, source: Source) -> DataFrame:
    """Count the places and buildings in territory claimed by more than one country.

    A claim is the territorial area of a country, dependency or locality with a well-formed country
    code. Returns one row per layer and set of ``countries``, with the bounds of the feature
    positions. A feature's position is its bounding box centre.
    """

    def read_centres(layer: LayerSpec) -> DataFrame:
        layer_features = inputs.rows(spark, source, layer).where(boxes.is_valid("bbox"))
        return layer_features.select(*boxes.centre_columns("bbox"), "id")

    features = inputs.union_layers(read_centres, (PLACES, BUILDINGS))
    claims = (
        inputs.rows(spark, source, DIVISION_AREAS)
        .where("is_territorial AND subtype IN ('country', 'dependency', 'locality')")
        .where(F.col("country").rlike(rf"\A{COUNTRY_CODE}\z"))
    )
    return (
        spatial.PointLocator(claims.select("country", "bbox", "geometry").distinct())
        .covering(features)
        .groupBy("id", "layer", "lon", "lat")
        .agg(F.sort_array(F.collect_set("country")).alias("claimants"))
        .where("size(claimants) > 1")
        .groupBy("layer", F.array_join("claimants", ",").alias("countries"))
        .agg(
            F.count("*").alias("feature_count"),
            *boxes.bounds_aggregates(boxes.POINT_BOX_SQL),
        )
    )
