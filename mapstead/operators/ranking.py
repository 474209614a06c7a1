"""Ranking and numbering rows when a single group may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapstead.operators.skew import Lookup
from mapstead.settings import ROWS_PER_TASK
from mapstead.workspace import materialize

# monotonically_increasing_id() stores the partition ID above a row counter of this many bits.
COUNTER_BITS = 33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so group size does not matter.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= limit)


def with_ordinal(
    df: DataFrame, order_by: Sequence[str], output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based index in sort order, either globally or within groups of non-null keys.

    Each range partition is sorted and numbered independently. Only one count per partition and
    group is then shuffled to compute the offsets.
    """
    sorted_df = materialize(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumn("_serial", F.monotonically_increasing_id())
    ).withColumn("_range", F.shiftright("_serial", COUNTER_BITS))
    cumulative_window = Window.partitionBy(*within or [F.lit(0)]).orderBy("_range")
    offsets = (
        sorted_df.groupBy(*within, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .withColumn(
            "_shift", F.sum("_rows").over(cumulative_window) - F.expr("_rows + _first")
        )
        .select(*within, "_range", "_shift")
    )
    with_offsets = Lookup(offsets).join(sorted_df, [*within, "_range"])
    return with_offsets.select(
        *df.columns, F.expr("_serial + _shift").alias(output_col)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, using a window, or a distributed sort for skewed keys."""
    key_counts = df.groupBy(*keys).count()
    skewed_keys = Lookup(
        key_counts.where(F.col("count") > ROWS_PER_TASK(df.sparkSession)).drop("count")
    )
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    if skewed_keys.is_empty:
        return df.withColumn(output_col, row_number)
    skewed_df = with_ordinal(
        skewed_keys.join(df, keys, "left_semi"), order_by, output_col, within=keys
    )
    unskewed_df = skewed_keys.join(df, keys, "left_anti").withColumn(
        output_col, row_number
    )
    return unskewed_df.unionByName(
        skewed_df.withColumn(output_col, F.col(output_col) + 1)
    )
