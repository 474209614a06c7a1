"""Helpers for streaming files from an input folder and writing micro-batches to a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mapstead.sources import inputs
from mapstead.sources.tables import Target
from mapstead.workspace import short_lived

# Approximate micro-batch size when processing a backlog.
BYTES_PER_BATCH = 64 << 30


def read_file_stream(
    spark: SparkSession, input_path: str, table_name: str
) -> DataFrame:
    """Stream Parquet files from a folder using the declared schema of a raw table."""
    reader = spark.readStream.schema(inputs.SCHEMAS[table_name])
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(input_path)


def start(
    stream_df: DataFrame,
    target: Target,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` per micro-batch, checkpointing next to the tables.

    After a restart Spark may replay the last batch with the same ID, which ``process_batch`` must
    ignore. With a ``trigger_interval`` the query runs indefinitely; otherwise it stops once all
    available data is processed.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived():
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_and_clean_up)
        .option(
            "checkpointLocation", (target.folder / "_progress" / checkpoint_name).path
        )
        .trigger(**trigger)
        .start()
    )
