"""Helpers for deduplicating document tables by id and measuring their size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.operators.skew import Lookup

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def deduplicate_documents(df: DataFrame, *carried: str) -> DataFrame:
    """Return one row per non-null ``doc_id``, with its ``text`` and the ``carried`` columns.

    For duplicate ids, keep the greatest row when ordered by those columns. Duplicates are detected
    from the ids alone, so full rows are not shuffled if there are none.
    """
    configure_arrow_batch_size(df.sparkSession)
    value_columns = ["text", *carried]
    df = df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *carried)
    df = df.where("doc_id IS NOT NULL")
    duplicate_ids = df.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not duplicate_ids.count():
        return df
    duplicate_ids = Lookup(duplicate_ids)
    deduplicated = (
        duplicate_ids.join(df, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(F.max(F.struct(*value_columns)).alias("row"))
        .select("doc_id", "row.*")
    )
    return duplicate_ids.join(df, ["doc_id"], "left_anti").unionByName(deduplicated)


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
