"""Flatten nested place attributes into tables: addresses, categories and the taxonomy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.model.layers import ADDRESS, PLACES
from mapstead.sources import inputs
from mapstead.sources.inputs import Source

IS_NOT_PERMANENTLY_CLOSED = "operating_status IS DISTINCT FROM 'permanently_closed'"


def confidence_sort_order() -> list[Column]:
    """Return the sort keys for ranking places: confidence descending (null/NaN last), then id."""
    return [F.expr("nanvl(confidence, NULL)").desc_nulls_last(), F.col("id")]


def place_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per address. A place with no addresses gets one row at position 0."""
    return (
        inputs.rows(spark, source, PLACES)
        .select("id", F.posexplode_outer("addresses").alias("index", "address"))
        .selectExpr("id AS place_id", "nvl(index + 1, 0) AS position", "address.*")
    )


PLACE_ADDRESSES_SQL = f"""
    SELECT id AS place_id, n::INT AS position,
           {", ".join(f"addresses[n].{name} AS {name}" for name in ADDRESS.names)}
    FROM raw_places,
         unnest(CASE WHEN len(addresses) > 0 THEN range(1, len(addresses) + 1) ELSE [0] END) t(n)"""


def place_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per distinct, non-empty primary or alternate category of each place."""
    merged = "concat(array(categories.primary), nvl(categories.alternate, array()))"
    cleaned = F.expr(f"array_except({merged}, array('', NULL))")
    return (
        inputs.rows(spark, source, PLACES)
        .select(
            "id", "categories.primary", F.posexplode(cleaned).alias("index", "category")
        )
        .selectExpr(
            "id AS place_id",
            "category",
            "index + 1 AS position",
            "category <=> `primary` AS is_primary",
        )
    )


PLACE_CATEGORIES_SQL = """
    WITH lists AS (
        SELECT id, categories."primary" AS main, list_concat([main], categories.alternate) AS items
        FROM raw_places),
    firsts AS (
        SELECT id, main, items[n] AS category, min(n) AS n
        FROM lists, unnest(range(1, len(items) + 1)) t(n) WHERE items[n] != '' GROUP BY ALL)
    SELECT id AS place_id, category,
           row_number() OVER (PARTITION BY id ORDER BY n)::INT AS position,
           category IS NOT DISTINCT FROM main AS is_primary
    FROM firsts"""


def taxonomy_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count the places at each taxonomy node, both directly and including its descendants.

    Places are counted per full path first, so only the few distinct paths are exploded.
    """
    return (
        inputs.rows(spark, source, PLACES)
        .groupBy("taxonomy.hierarchy")
        .count()
        .select(F.array_compact("hierarchy").alias("steps"), "count")
        .select("*", F.posexplode("steps").alias("index", "node"))
        .withColumn("depth", F.col("index") + 1)
        .groupBy(F.expr("array_join(slice(steps, 1, depth), '/') AS path"), "depth")
        .agg(
            F.min("node").alias("node"),
            F.sum("count").alias("place_count"),
            F.expr("sum(IF(depth = size(steps), count, 0)) AS direct_count"),
        )
    )


TAXONOMY_ROLLUP_SQL = """
    WITH paths AS (
        SELECT list_filter(taxonomy.hierarchy, lambda step: step IS NOT NULL) AS steps
        FROM raw_places)
    SELECT array_to_string(steps[:n], '/') AS path, n::INT AS depth, min(steps[n]) AS node,
           count(*) AS place_count, count(*) FILTER (n = len(steps)) AS direct_count
    FROM paths, unnest(range(1, len(steps) + 1)) t(n) GROUP BY ALL"""
