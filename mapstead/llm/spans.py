"""Executor-side helpers for spans: half-open ranges of positions within a document."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mapstead.functions.batch import LONG, arrow_batch_udf, arrow_struct_type
from mapstead.functions.ragged import list_array, struct_array

SPANS_TYPE = pa.list_(arrow_struct_type(start=LONG, end=LONG))

# Positions are below 2^32, so the row index can be packed into the high bits of the same int64.
_ROW_SHIFT = 32


def explode_lists(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Explode a list column into (row indices, elements), treating null lists as empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), lengths), column.flatten()


def merged(
    row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row and return them sorted."""
    row_prefix = row_idx.astype(np.int64) << _ROW_SHIFT
    starts = np.sort(row_prefix + starts)
    ends = np.sort(row_prefix + ends)
    is_boundary = np.ones(len(row_idx) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    row_idx, starts = np.divmod(starts[is_boundary[:-1]], 1 << _ROW_SHIFT)
    return row_idx, starts, ends[is_boundary[1:]] - (row_idx << _ROW_SHIFT)


def span_column(
    row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.Array:
    """Build a ``SPANS_TYPE`` column of length ``num_rows`` holding each row's merged spans."""
    row_idx, starts, ends = merged(row_idx, starts, ends)
    return list_array(row_idx, struct_array(start=starts, end=ends), num_rows)


@arrow_batch_udf(SPANS_TYPE)
def merge_spans(column: pa.Array) -> pa.Array:
    """Merge the overlapping or adjacent (start, end) spans in each list."""
    row_idx, spans = explode_lists(column)
    starts, ends = (field.to_numpy() for field in spans.flatten())
    return span_column(row_idx, starts, ends, len(column))


def span_mask(column: pa.Array, row_offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the elements covered by their row's spans.

    Spans must already be merged. Row ``i`` starts at ``row_offsets[i]``.
    """
    row_idx, spans = explode_lists(column)
    boundaries = np.column_stack(
        [row_offsets[row_idx] + field.to_numpy() for field in spans.flatten()]
    ).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=row_offsets[-1])
    return np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
