"""Proximity queries on points: nearest places, service access, clusters and duplicates.

Places with identical coordinates are aggregated into one weighted location before spatial joins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions import points
from mapstead.functions.batch import with_column_once
from mapstead.functions.text import normalized_name
from mapstead.model.layers import PLACES
from mapstead.operators.nearest import nearest_neighbours
from mapstead.operators.proximity import join_within_radius, with_proximity_cluster
from mapstead.operators.skew import Lookup, with_group_aggregates
from mapstead.plans.buildings import read_building_points
from mapstead.plans.places import IS_NOT_PERMANENTLY_CLOSED
from mapstead.sources import inputs
from mapstead.sources.inputs import Source
from mapstead.workspace import materialize, materialize_with_metrics

EVERYDAY_SERVICES = ("grocery", "pharmacy", "school")

POSITION = ["lon", "lat"]


def _read_place_points(
    spark: SparkSession, source: Source, *columns: str, where: str = "true"
) -> DataFrame:
    """Read places with a valid point, returning the given columns plus ``lon`` and ``lat``."""
    places = inputs.rows(spark, source, PLACES).where(where)
    return points.extract_valid_points(places.selectExpr(*columns, "geometry"))


def nearest_places(spark: SparkSession, source: Source, count: int = 3) -> DataFrame:
    """Find each request's nearest places at any distance, excluding permanently closed ones."""
    requests = inputs.table(spark, source, "geocode_requests").where(
        points.is_valid_position()
    )
    requests = requests.select("request_id", *POSITION).dropDuplicates(["request_id"])
    places = _read_place_points(
        spark, source, "id AS place_id", where=IS_NOT_PERMANENTLY_CLOSED
    )
    nearest = nearest_neighbours(requests, "request_id", places, "place_id", count)
    return nearest.select("request_id", "rank", "place_id", "distance_m")


def service_access(
    spark: SparkSession, source: Source, walk_m: float = 500.0
) -> DataFrame:
    """Count everyday services within ``walk_m`` of each home, with the distance to the nearest."""
    homes = read_building_points(spark, source, "id AS building_id", "subtype")
    homes = points.wrap_coordinates(
        homes.where("subtype = 'residential'").drop("subtype")
    )
    count_columns = {f"{service}_count": service for service in EVERYDAY_SERVICES}
    services = (
        _read_place_points(
            spark, source, "categories.primary AS kind", where=IS_NOT_PERMANENTLY_CLOSED
        )
        .where(F.col("kind").isin(*EVERYDAY_SERVICES))
        .groupBy(*POSITION)
        .agg(
            *(
                F.expr(f"count_if(kind = '{kind}') AS {name}")
                for name, kind in count_columns.items()
            )
        )
    )
    access, metrics = materialize_with_metrics(
        join_within_radius(homes, services, walk_m, dict.fromkeys(count_columns, "sum"))
        .withColumn("in_crowd", F.isnull("distance_m"))
        .unionByName(homes, allowMissingColumns=True)
        .groupBy(*homes.columns)
        .agg(
            *(F.expr(f"nvl(sum({name}), 0) AS {name}") for name in count_columns),
            F.expr("min(distance_m) AS nearest_m"),
            F.expr("max(in_crowd) AS in_crowd"),
        ),
        in_crowd=F.count_if("in_crowd"),
    )
    # Services in dense areas are pre-aggregated without distances, so find the nearest separately.
    if metrics["in_crowd"]:
        locations = services.withColumn("spot", F.struct(*POSITION))
        nearest = nearest_neighbours(
            access.where("in_crowd"), "building_id", locations, "spot", 1
        )
        access = access.join(nearest, "building_id", "left")
        access = access.withColumn("nearest_m", F.coalesce("distance_m", "nearest_m"))
    return access.select("building_id", *count_columns, "nearest_m")


def place_clusters(
    spark: SparkSession, source: Source, radius_m: float = 50.0, min_places: int = 5
) -> DataFrame:
    """Find commercial centres with DBSCAN, labelling each cluster by its smallest core place id."""
    places = _read_place_points(spark, source, "id")
    locations = places.groupBy(*POSITION).agg(
        F.min("id").alias("first"), F.count("*").alias("places")
    )
    neighbour_counts = materialize(
        join_within_radius(
            locations.drop("places"), locations, radius_m, {"places": "sum"}
        )
        .groupBy(*POSITION, "first")
        .agg(F.sum("places").alias("neighbour_count"))
    )
    is_core = F.col("neighbour_count") >= min_places
    clustered = with_proximity_cluster(neighbour_counts.where(is_core), radius_m)
    core_points = with_group_aggregates(
        clustered, "chain", F.min("first").alias("cluster_id")
    ).drop("chain")
    non_core_points = neighbour_counts.where(~is_core)
    border_candidates = non_core_points.where("neighbour_count > 1")
    border_and_noise = (
        join_within_radius(
            border_candidates, core_points, radius_m, {"cluster_id": "min"}
        )
        .unionByName(non_core_points, allowMissingColumns=True)
        .groupBy(*non_core_points.columns)
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    role = (
        F.when(is_core, "core")
        .when(F.isnull("cluster_id"), "noise")
        .otherwise("border")
    )
    labelled = Lookup(core_points.unionByName(border_and_noise).drop("first")).join(
        places, POSITION
    )
    return labelled.select("id", role.alias("role"), "cluster_id", "neighbour_count")


def duplicate_place_groups(
    spark: SparkSession, source: Source, radius_m: float = 50.0
) -> DataFrame:
    """Group duplicate places by normalized name and proximity, and pick the record to keep."""
    places = _read_place_points(
        spark, source, "id", "nanvl(confidence, NULL) AS confidence", "names.primary"
    )
    places = with_column_once(places, "name", normalized_name("primary")).where(
        "name IS NOT NULL"
    )
    sort_key = "struct(confidence IS NULL AS unrated, -confidence AS doubt, id)"
    location_keys = ["name", *POSITION]
    records = materialize(places.selectExpr(*location_keys, f"{sort_key} AS standing"))
    locations = records.groupBy(*location_keys).agg(
        F.min("standing").alias("best"), F.count("*").alias("size")
    )
    groups = with_group_aggregates(
        with_proximity_cluster(materialize(locations), radius_m, by=["name"]),
        "chain",
        F.expr("min(best).id AS keep_id"),
        F.expr("sum(size) AS group_size"),
    )
    duplicates = Lookup(
        groups.where("group_size > 1").select(*location_keys, "keep_id", "group_size")
    )
    return duplicates.join(records, location_keys).select(
        "standing.id", "keep_id", "group_size"
    )
