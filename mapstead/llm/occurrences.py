"""Find the positions in a corpus whose hashed content occurs more than once.

There can be a position for every few words, so positions are shuffled as packed arrays, one row per
bucket and batch. To limit skew from hot keys, at most two occurrences per batch go to a key's own
bucket. The rest are already known to be duplicates and are distributed across all buckets.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mapstead.functions.ragged import changes, offsets
from mapstead.llm.text import Texts, binary_column, chunks, batch_by_size, mix64
from mapstead.settings import ROWS_PER_TASK

# Sentinel key for occurrences already known to be duplicates. All other keys are made odd.
_SETTLED = 0

_PACKED_DTYPES = {"doc_ids": np.int64, "positions": np.int32, "keys": np.uint64}


class Occurrences(NamedTuple):
    """Positions with two content hashes: ``route`` selects the bucket and ``key`` is compared.

    If the hashes are independent, a false match requires a key collision within one bucket, so the
    false positive rate does not increase as the corpus grows.
    """

    doc_id: np.ndarray
    position: np.ndarray
    key: np.ndarray
    route: np.ndarray


def _find_duplicate_keys(
    doc_id: np.ndarray, position: np.ndarray, key: np.ndarray
) -> np.ndarray:
    """Return the indices of occurrences with a duplicate key, sorted by (key, doc_id, position)."""
    order = np.argsort(key)
    is_first = changes(key[order])
    dup_indices = order[~(is_first & np.roll(is_first, -1))]
    return dup_indices[
        np.lexsort((position[dup_indices], doc_id[dup_indices], key[dup_indices]))
    ]


def _pack_buckets(
    partition_key: np.ndarray, buckets: int, *arrays: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition ``arrays`` into one row of ``_PACKED_DTYPES`` columns per non-empty bucket."""
    bucket = (mix64(partition_key) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    bounds = np.append(np.flatnonzero(changes(bucket[order])), len(order))
    columns = {
        name: binary_column(array[order], bounds)
        for name, array in zip(_PACKED_DTYPES, arrays)
    }
    return pa.record_batch(
        {"bucket": bucket[order[bounds[:-1]]].astype(np.int64), **columns}
    )


def _unpack_bucket(bucket: pa.Table) -> list[np.ndarray]:
    return [
        Texts.of(bucket[name]).data.view(_PACKED_DTYPES[name])
        for name in bucket.column_names[1:]
    ]


def _bucket_occurrences(
    batches: Iterator[pa.RecordBatch], find: Callable, buckets: int, batch_size: int
) -> Iterator[pa.RecordBatch]:
    for parts in batch_by_size(
        map(find, chunks(batches)), lambda part: len(part.key), batch_size
    ):
        doc_id, position, key, partition_key = map(np.concatenate, zip(*parts))
        key |= 1
        dup_indices = _find_duplicate_keys(doc_id, position, key)
        known_dups = dup_indices[2:][key[dup_indices[2:]] == key[dup_indices[:-2]]]
        key[known_dups], partition_key[known_dups] = _SETTLED, doc_id[known_dups]
        yield _pack_buckets(
            partition_key, buckets, doc_id, position.astype(np.int32), key
        )


def _repeats_in_bucket(bucket: pa.Table, buckets: int, with_earliest: bool) -> pa.Table:
    """Find the duplicate occurrences in a bucket and rebucket them by document id."""
    doc_id, position, key = _unpack_bucket(bucket)
    is_dup = key == _SETTLED
    dup_indices = _find_duplicate_keys(doc_id, position, key)
    is_dup[
        dup_indices if with_earliest else dup_indices[~changes(key[dup_indices])]
    ] = True
    return pa.table(
        _pack_buckets(doc_id[is_dup], buckets, doc_id[is_dup], position[is_dup])
    )


def _group_by_document(bucket: pa.Table) -> pa.Table:
    doc_id, position = _unpack_bucket(bucket)
    unique_doc_ids, counts = np.unique(doc_id, return_counts=True)
    positions = pa.ListArray.from_arrays(offsets(counts), position[np.argsort(doc_id)])
    return pa.table({"doc_id": unique_doc_ids, "positions": positions})


def find_repeated_positions(
    documents: DataFrame,
    find: Callable[[pa.RecordBatch], Occurrences],
    expected_count: float,
    with_earliest: bool,
) -> DataFrame:
    """Return the unordered ``positions`` with a duplicate key, for each ``doc_id`` that has any.

    ``find`` extracts the occurrences from a batch of documents, and ``expected_count`` estimates
    their total across the corpus. A key's first occurrence (lowest id, then position) is included
    only if ``with_earliest`` is true.
    """
    spark = documents.sparkSession
    rows_per_task = ROWS_PER_TASK(spark)
    buckets = max(
        math.ceil(2 * expected_count / rows_per_task),
        spark.sparkContext.defaultParallelism,
    )
    assign_buckets = partial(
        _bucket_occurrences, find=find, buckets=buckets, batch_size=rows_per_task
    )
    # Sort for determinism, so that a retried task assigns every occurrence to the same bucket as
    # the original attempt.
    return (
        documents.sortWithinPartitions("doc_id")
        .mapInArrow(
            assign_buckets, "bucket long, doc_ids binary, positions binary, keys binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _repeats_in_bucket(bucket, buckets, with_earliest),
            "bucket long, doc_ids binary, positions binary",
        )
        .groupBy("bucket")
        .applyInArrow(_group_by_document, "doc_id long, positions array<int>")
    )
