"""Equi-joins that stay balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from mapstead.settings import BROADCAST_BYTES, ROWS_PER_TASK
from mapstead.workspace import materialize_with_metrics

# Maximum pair comparisons per task, as a multiple of its row limit.
PAIRS_PER_ROW = 200

# Expected sample size for a key that is exactly at the per-task row limit.
SAMPLES_PER_TASK = 5_000

WORD_BYTES = 8

# Broadcast size of one hash bucket and its two salt counts.
SLOT_BYTES = 6 * WORD_BYTES


def _bytes_sql(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, StringType | BinaryType):
        return f"{WORD_BYTES} + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        field_bytes = (
            _bytes_sql(f"{expr}.`{field.name}`", field.dataType) for field in dtype
        )
        return " + ".join((str(2 * WORD_BYTES), *field_bytes))
    if isinstance(dtype, MapType):
        key_bytes = _bytes_sql(f"map_keys({expr})", ArrayType(dtype.keyType))
        return f"{key_bytes} + {_bytes_sql(f'map_values({expr})', ArrayType(dtype.valueType))}"
    if isinstance(dtype, ArrayType):
        total = f"aggregate({expr}, 0L, (n, item) -> n + {_bytes_sql('item', dtype.elementType)})"
        return f"{2 * WORD_BYTES} + coalesce({total}, 0)"
    return str(WORD_BYTES)


def row_bytes_sql(rows: DataFrame) -> str:
    """Return SQL that estimates a row's size in a hash table, in bytes."""
    column_bytes = (
        _bytes_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return f"({3 * WORD_BYTES}L + {' + '.join(column_bytes)})"


def _row_hash(rows: DataFrame) -> Column:
    """Return a row hash that, unlike a random number, is stable across task retries.

    The partition ID is included so that identical rows are also spread out.
    """
    hashable_cols = (name for name, dtype in rows.dtypes if "map<" not in dtype)
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on shared columns; ``condition`` further restricts an inner join."""
    joined = left.join(right, list(on), how)
    return joined if condition is None else joined.where(condition)


def _join_key_bucket(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key consistently on both sides, into few enough buckets to broadcast."""
    key_schema = left.select(*on).union(right.select(*on)).schema
    num_buckets = max(1, BROADCAST_BYTES(left.sparkSession) // SLOT_BYTES)
    return F.pmod(
        F.xxhash64(*(F.col(key.name).cast(key.dataType) for key in key_schema)),
        F.lit(num_buckets),
    )


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Find the keys too large for one task and the number of salts each side needs."""
    max_rows = ROWS_PER_TASK(left.sparkSession)
    max_pairs = float(max_rows * PAIRS_PER_ROW)
    fraction = min(1.0, SAMPLES_PER_TASK / max_rows)
    sampled = left.select(*on, F.lit(True).alias("_left")).sample(fraction, seed=1)
    sampled = sampled.union(right.select(*on, F.lit(False)).sample(fraction, seed=2))
    right_chunk_size = f"least(_rights, {max_rows}, greatest(sqrt({max_pairs}D), {max_pairs}D / _lefts))"
    return (
        sampled.groupBy(*on)
        .agg(
            F.expr(f"greatest(1, count_if(_left) / {fraction}D) AS _lefts"),
            F.expr(f"greatest(1, count_if(NOT _left) / {fraction}D) AS _rights"),
        )
        .withColumn("_chunk", F.expr(right_chunk_size))
        .selectExpr(
            *on,
            f"int(ceil(_lefts / least({max_rows}, ceil({max_pairs}D / _chunk)))) AS _left_parts",
            "int(ceil(_rights / _chunk)) AS _right_parts",
        )
        .where("_left_parts > 1 OR _right_parts > 1")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting skewed keys across tasks.

    Skewed keys are detected by sampling. Every salt on one side is joined with every salt on the
    other, so the sample affects only load balance, never the result. Salt counts are stored per
    hash bucket, which bounds the table size however many keys are skewed; a non-skewed key in the
    same bucket is simply salted too.
    """
    is_semi_or_anti = how.endswith(("semi", "anti"))
    if is_semi_or_anti:
        right = right.select(*on).distinct()
    key_bucket = _join_key_bucket(left, right, on)
    salt_counts, metrics = materialize_with_metrics(
        _find_skewed_keys(left, right.limit(0) if is_semi_or_anti else right, on)
        .groupBy(key_bucket.alias("_key_slot"))
        .agg(*(F.max(name).alias(name) for name in ("_left_parts", "_right_parts"))),
        right_parts=F.expr("nvl(max(_right_parts), 0)"),
    )
    if not metrics["right_parts"]:
        return join_on(left, right.hint("merge"), on, how, condition)

    def add_salt(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        bucketed = rows.withColumn("_key_slot", key_bucket)
        return bucketed.join(F.broadcast(salt_counts), "_key_slot", "left").select(
            *rows.columns,
            F.pmod(_row_hash(rows), F.expr(f"nvl({salt_col}_parts, 1)"))
            .cast("int")
            .alias(salt_col),
            F.expr(
                f"explode(sequence(0, nvl({other_salt_col}_parts, 1) - 1)) AS {other_salt_col}"
            ),
        )

    def join_with_salt(how: str) -> DataFrame:
        sides = add_salt(left, "_left", "_right"), add_salt(
            right, "_right", "_left"
        ).hint("merge")
        return join_on(*sides, [*on, "_left", "_right"], how, condition).drop(
            "_left", "_right"
        )

    if how == "inner" or metrics["right_parts"] == 1:
        return join_with_salt(how)
    # With the right side split across salts, no single salt can prove a left row is unmatched.
    unmatched = salted_join(left, right, on, "left_anti")
    return join_with_salt("inner").unionByName(unmatched, allowMissingColumns=True)


class Lookup:
    """A materialized right side for joins: broadcast if its estimated size allows, else salted."""

    def __init__(self, rows: DataFrame, /, **metrics: Column):
        size = F.expr(f"nvl(sum({row_bytes_sql(rows)}), 0)")
        self.rows, self.metrics = materialize_with_metrics(rows, size=size, **metrics)
        self.is_empty = self.metrics["size"] == 0
        self.is_small = self.metrics["size"] <= BROADCAST_BYTES(rows.sparkSession)

    def join(
        self,
        left: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Join ``left`` to this lookup; ``how`` is inner or any kind of left join."""
        if self.is_small:
            return join_on(left, F.broadcast(self.rows), on, how, condition)
        return salted_join(left, self.rows, on, how, condition)


def repartition_skewed_rows(
    rows: DataFrame, broadcast_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Repartition rows whose key has many matches in ``broadcast_df``, which must be broadcastable.

    Otherwise a broadcast join would produce all pairs for such a key in the few tasks that read
    its rows. Other rows are not shuffled.
    """
    key_counts = broadcast_df.groupBy(*on).count()
    skewed_keys = Lookup(key_counts.where(F.col("count") > PAIRS_PER_ROW).select(*on))
    if skewed_keys.is_empty:
        return rows
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed_df = skewed_keys.join(rows, on, "left_semi").withColumn(
        "_lot", _row_hash(rows)
    )
    return skewed_keys.join(rows, on, "left_anti").union(
        skewed_df.repartition(num_partitions, "_lot").drop("_lot")
    )


def with_group_aggregates(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add group aggregates to each row without moving a group to one task as a window would."""
    return Lookup(rows.groupBy(key).agg(*aggregates)).join(rows, [key])
