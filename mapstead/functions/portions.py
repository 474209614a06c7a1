"""Split Arrow batches by size in bytes, since row count is a poor proxy for memory use."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mapstead.functions import ragged


def row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's size in bytes. Supports numeric, string and binary columns."""
    sizes = np.zeros(len(batch), dtype=np.int64)
    for column in batch.columns:
        if pa.types.is_primitive(column.type):
            sizes += column.type.byte_width
        else:
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of up to about ``CHUNK_ELEMENTS`` bytes, copied to new buffers."""
    for batch in filter(len, batches):
        for chunk in ragged.chunk_slices(row_bytes(batch)):
            yield batch.take(np.arange(chunk.start, chunk.stop))


def group_starts(batch: pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    """Return the start index of each group of consecutive rows with the same key."""
    encoded = (batch[name].dictionary_encode(null_encoding="encode") for name in key)
    return np.flatnonzero(
        ragged.changes(*(column.indices.to_numpy() for column in encoded))
    )


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Like :func:`split_batches`, but keep each key in one batch. Input must be sorted by key."""
    pending = []
    for batch in split_batches(batches):
        (combined,) = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        )
        last_group_start = group_starts(combined, key)[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending
