"""Spatial clustering of rows so that each output file covers a small geographic area.

Rows have an ``id`` and the four flat bbox columns. They are sorted by a numeric *spatial key*: the
size class of the bbox, then the curve index of its centre, then a hash of the id. The hash lets
rows at the same location be split across as many files as needed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions.batch import with_column_once
from mapstead.functions.boxes import BBOX_FIELDS
from mapstead.functions.curve import with_curve_index
from mapstead.operators.ranking import top_per_group, with_ordinal
from mapstead.settings import ROWS_PER_FILE, ROWS_PER_TASK
from mapstead.workspace import materialize_with_metrics

# Bboxes over 0.5 degrees and over 16 degrees are clustered separately from smaller ones. One huge
# bbox would otherwise inflate the envelope of an ordinary file and defeat data skipping.
SIZE_CLASSES = (0.5, 16.0)

# With two bits for the size class, a spatial key has 53 bits and is exact as a double.
CURVE_BITS, HASH_BITS = 32, 19

# Small tables are split for parallelism, but not into files with fewer rows than this.
MIN_ROWS_PER_FILE = 2_000

# Number of keys sampled per file to estimate the range boundaries.
SAMPLES_PER_FILE = 200

# Geometry bytes that count as one extra row when sizing files.
ROW_BYTES = 512

# Optional column that distinguishes exact duplicate rows so they can be split across files.
SOURCE_ROW_COLUMN = "_source_row"


def with_source_row(df: DataFrame) -> DataFrame:
    """Add ``SOURCE_ROW_COLUMN`` to a DataFrame read from Parquet files."""
    return df.withColumn(
        SOURCE_ROW_COLUMN, F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def file_count(spark: SparkSession, row_count: int, min_files: int = 1) -> int:
    """Return the number of output files for ``row_count`` rows."""
    by_size = math.ceil(row_count / ROWS_PER_FILE(spark))
    by_cores = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_FILE
    )
    return max(1, by_size, by_cores, min(min_files, row_count))


def get_size_weighted_boxes(df: DataFrame) -> tuple[DataFrame, int]:
    """Return each row's bbox, repeated in proportion to its ``geometry`` size, and the total count.

    Fitting a clustering to these balances files by bytes instead of row count.
    """
    weight_sql = f"1 + nvl(length(geometry), 0) DIV {ROW_BYTES} AS weight"
    weighted_df, metrics = materialize_with_metrics(
        df.selectExpr(*BBOX_FIELDS, weight_sql), total=F.sum("weight")
    )
    return (
        weighted_df.selectExpr(*BBOX_FIELDS, "explode(sequence(1, weight))"),
        metrics["total"] or 0,
    )


def _row_hash_sql(df: DataFrame) -> str:
    return (
        f"xxhash64(id, {SOURCE_ROW_COLUMN})"
        if SOURCE_ROW_COLUMN in df.columns
        else "xxhash64(id)"
    )


def _with_spatial_key(df: DataFrame) -> DataFrame:
    """Add the spatial key ``_map_key``. Rows with no bbox get their own size class, sorted last."""
    extent = "greatest(abs(xmax - xmin), abs(ymax - ymin))"
    cases = (
        f"WHEN {extent} <= {limit}D THEN {n}L" for n, limit in enumerate(SIZE_CLASSES)
    )
    size_class = f"CASE {' '.join(cases)} WHEN xmin IS NOT NULL THEN 2L ELSE 3L END"
    key_prefix = f"shiftleft({size_class}, {CURVE_BITS}) | _curve"
    spatial_key = f"shiftleft({key_prefix}, {HASH_BITS}) | {_row_hash_sql(df)} & {2**HASH_BITS - 1}"
    centre = "(xmin + xmax) * 0.5D", "(ymin + ymax) * 0.5D"
    indexed_df = with_curve_index(df, "_curve", *centre, bits=CURVE_BITS // 2)
    return indexed_df.selectExpr("* EXCEPT (_curve)", f"{spatial_key} AS _map_key")


def compute_range_boundaries(
    keys: DataFrame, approx_count: int, num_ranges: int
) -> list[int]:
    """Return the boundaries that split the distinct keys into ``num_ranges`` equal-sized ranges.

    If ``approx_count`` exceeds the per-task row limit, Spark sorts the keys and only the
    boundaries are collected to the driver.
    """
    if approx_count <= ROWS_PER_TASK(keys.sparkSession):
        distinct_keys = np.unique(keys.toArrow()[0])
        ordinals = np.arange(1, len(distinct_keys))
        return distinct_keys[1:][
            ordinals * num_ranges % len(distinct_keys) < num_ranges
        ].tolist()
    distinct_keys, metrics = materialize_with_metrics(
        keys.toDF("key").distinct(), keys=F.count("*")
    )
    is_boundary = (
        f"place > 0 AND place * {num_ranges} % {metrics['keys']} < {num_ranges}"
    )
    boundaries = (
        with_ordinal(distinct_keys, ["key"], "place").where(is_boundary).select("key")
    )
    return sorted(boundaries.toArrow()[0].to_pylist())


@dataclass(frozen=True)
class Clustering:
    """Range partitioning by spatial key. ``limits`` holds the boundaries between output files."""

    limits: Sequence[float]

    @classmethod
    def fitted(cls, df: DataFrame, row_count: int, min_files: int = 1) -> "Clustering":
        """Fit boundaries that balance rows across files, regardless of spatial skew.

        Sampling reads only the bbox columns, since synthetic ids hash as evenly as real ones.
        ``repartitionByRange`` would read all columns for its own sample, including geometry.
        """
        num_files = file_count(df.sparkSession, row_count, min_files)
        if num_files == 1:
            return cls(())
        sample_size = min(num_files * SAMPLES_PER_FILE, row_count)
        sample_df = df.sample(sample_size / row_count, seed=1).selectExpr(
            *BBOX_FIELDS, "rand(2) AS id"
        )
        keys = _with_spatial_key(sample_df).select("_map_key")
        return cls(
            [
                float(boundary)
                for boundary in compute_range_boundaries(keys, sample_size, num_files)
            ]
        )

    def arrange(
        self,
        df: DataFrame,
        partition_col: str | None = None,
        each_id_once: bool = False,
    ) -> DataFrame:
        """Repartition into one sorted partition per file, in a single shuffle.

        ``partition_col`` is the writer's partition column. ``each_id_once`` deduplicates by id
        within each output directory. Duplicates share a spatial key, so this adds no shuffle.
        """
        keyed_df = self._with_file(_with_spatial_key(df)).repartitionById(
            len(self.limits) + 1, "_file"
        )
        sort_cols = [partition_col, "_map_key"] if partition_col else ["_map_key"]
        if each_id_once:
            keyed_df = top_per_group(
                keyed_df, [*sort_cols, "id", "_file"], ["id"], 1
            ).drop("rank")
        return keyed_df.sortWithinPartitions(*sort_cols).drop(
            "_file", "_map_key", SOURCE_ROW_COLUMN
        )

    def _with_file(self, keyed_df: DataFrame) -> DataFrame:
        """Add each row's output file index as ``_file``, by binary search over the boundaries."""
        if not self.limits:
            return keyed_df.selectExpr("*", "0 AS _file")
        splits = [-math.inf, *self.limits, math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_map_key", outputCol="_file")
        # The generator makes codegen copy the wide row in a separate method that the JVM compiles.
        return with_column_once(
            bucketizer.transform(keyed_df), "_file", F.expr("int(_file)")
        )


def sort_by_spatial_key(df: DataFrame) -> DataFrame:
    """Sort by spatial key without triggering a job, for writers that only accept a query."""
    return _with_spatial_key(df).orderBy("_map_key").drop("_map_key", SOURCE_ROW_COLUMN)


def repartition_unclustered(df: DataFrame, num_files: int) -> DataFrame:
    """Hash-partition into one partition per file, without spatial clustering."""
    partition_id = F.expr(f"int(pmod({_row_hash_sql(df)}, {num_files}))")
    return df.repartitionById(num_files, partition_id).drop(SOURCE_ROW_COLUMN)
