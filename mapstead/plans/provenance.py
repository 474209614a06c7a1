"""Feature provenance: source lineage, licence attribution and data freshness."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions.text import parse_timestamp
from mapstead.plans import statements
from mapstead.sources import inputs
from mapstead.sources.inputs import Source

LINEAGE_FIELDS = (
    "property",
    "dataset",
    "license",
    "record_id",
    "update_time",
    "confidence",
)

# Two years before the default release.
STALE_BEFORE = datetime(2024, 6, 17, tzinfo=UTC)

_ENTRIES_SQL = f"(SELECT layer, id, unnest(sources) AS s FROM {statements.all_features('sources')})"


def _read_sources(spark: SparkSession, source: Source, *fields: str) -> DataFrame:
    """Read every feature with its ``sources`` array, pruned to the given fields."""
    entries = F.expr(
        f"arrays_zip({', '.join(f'sources.{name}' for name in fields)}) AS sources"
    )
    return inputs.union_layers(
        lambda layer: inputs.features(spark, source, layer, entries)
    )


def source_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per feature source. A feature with no sources gets one row at position 0."""
    return (
        _read_sources(spark, source, *LINEAGE_FIELDS)
        .select("layer", "id", F.posexplode_outer("sources").alias("index", "entry"))
        .selectExpr("layer", "id", "nvl(index + 1, 0) AS position", "entry.*")
    )


SOURCE_LINEAGE_SQL = f"""
    SELECT layer, id, n::INT AS position,
           {", ".join(f"sources[n].{name} AS {name}" for name in LINEAGE_FIELDS)}
    FROM {statements.all_features("sources")},
         unnest(CASE WHEN len(sources) > 0 THEN range(1, len(sources) + 1) ELSE [0] END) t(n)"""


def source_freshness(
    spark: SparkSession, source: Source, stale_before: datetime = STALE_BEFORE
) -> DataFrame:
    """Summarize freshness per layer and dataset, counting missing and unparseable timestamps."""
    return (
        _read_sources(spark, source, "dataset", "update_time")
        .select("layer", F.inline("sources"))
        .withColumn("updated", parse_timestamp("update_time"))
        .groupBy("layer", "dataset")
        .agg(
            F.count("*").alias("entry_count"),
            F.expr("count(*) - count(update_time) AS missing_count"),
            F.expr("count(update_time) - count(updated) AS unreadable_count"),
            F.count_if(F.col("updated") < stale_before).alias("stale_count"),
            F.min("updated").alias("oldest"),
            F.max("updated").alias("newest"),
        )
    )


SOURCE_FRESHNESS_SQL = rf"""
    WITH times AS (
        SELECT layer, s.dataset, s.update_time AS text,
               CASE WHEN len(text) = 10 THEN text || 'T00:00:00Z' ELSE text END AS zoned,
               CASE WHEN regexp_full_match(zoned,
                        '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                    THEN make_timestamp(epoch_us(try_cast(zoned AS TIMESTAMPTZ))) END AS updated
        FROM {_ENTRIES_SQL})
    SELECT layer, dataset, count(*) AS entry_count, count(*) - count(text) AS missing_count,
           count(text) - count(updated) AS unreadable_count,
           count(*) FILTER (updated < TIMESTAMP '2024-06-17') AS stale_count,
           min(updated) AS oldest, max(updated) AS newest
    FROM times GROUP BY ALL"""


def license_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count source entries and features by dataset and licence, per layer and across all layers.

    A feature is counted only at its first entry for each (dataset, licence) pair, which avoids a
    distinct count over ids.
    """
    return (
        _read_sources(spark, source, "dataset", "license", "confidence")
        .selectExpr("*", "arrays_zip(sources.dataset, sources.license) AS credits")
        .selectExpr("layer", "credits", "posexplode(sources) AS (index, entry)")
        .groupBy("layer", "entry.dataset", "entry.license")
        .agg(
            F.count("*").alias("entries"),
            F.expr(
                "count_if(array_position(credits, credits[index]) = index + 1) AS features"
            ),
            F.expr("sum(nanvl(entry.confidence, NULL)) AS confidence"),
            F.expr("count(nanvl(entry.confidence, NULL)) AS rated"),
        )
        .withColumn("layer", F.expr("explode(array(layer, 'all'))"))
        .groupBy("layer", "dataset", "license")
        .agg(
            F.sum("entries").alias("entry_count"),
            F.sum("features").alias("feature_count"),
            F.expr("try_divide(sum(confidence), sum(rated)) AS mean_confidence"),
        )
    )


LICENSE_ATTRIBUTION_SQL = f"""
    SELECT coalesce(origin, 'all') AS layer, dataset, license, count(*) AS entry_count,
           count(DISTINCT feature) AS feature_count,
           avg(confidence) FILTER (NOT isnan(confidence)) AS mean_confidence
    FROM (SELECT layer AS origin, (layer, id) AS feature, s.dataset, s.license, s.confidence
          FROM {_ENTRIES_SQL})
    GROUP BY GROUPING SETS ((origin, dataset, license), (dataset, license))"""
