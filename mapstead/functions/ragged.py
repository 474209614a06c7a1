"""Indexing helpers for ragged arrays: variable-length segments stored flat, as in Arrow lists."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Target number of expanded elements per vectorised chunk. Bounds memory use per task.
CHUNK_ELEMENTS = 1 << 20


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + size)`` into flat arrays of (range index, value)."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - offsets(sizes)[:-1])[range_idx],
    )


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key differs from its previous value."""
    changed = np.ones(len(keys[0]), dtype=bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def factorize(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode key tuples as integers in sort order. Return (codes, first index of each code)."""
    order = np.lexsort(keys[::-1])
    is_group_start = changes(*(key[order] for key in keys))
    codes = np.empty(len(order), dtype=np.int64)
    codes[order] = np.cumsum(is_group_start) - 1
    return codes, order[is_group_start]


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the values in each of ``num_groups`` groups."""
    return np.bincount(group_ids, values, num_groups).astype(np.float64)


def indices_to_mask(indices: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of ``length`` elements that is true at the given indices."""
    mask = np.zeros(length, dtype=bool)
    mask[indices] = True
    return mask


def chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Return one or more consecutive slices whose sizes sum to about ``CHUNK_ELEMENTS`` each."""
    split_points = np.flatnonzero(np.diff(offsets(sizes)[:-1] // CHUNK_ELEMENTS)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *split_points, len(sizes)])
    )


def struct_array(is_valid: np.ndarray | None = None, **fields) -> pa.StructArray:
    """Build an Arrow struct array that is null where ``is_valid`` is false."""
    mask = None if is_valid is None else pa.array(~is_valid)
    return pa.StructArray.from_arrays(list(fields.values()), list(fields), mask=mask)


def list_array(
    parent_idx: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    """Group values by parent index into ``num_lists`` Arrow lists, preserving their order."""
    if np.any(parent_idx[1:] < parent_idx[:-1]):
        values = values.take(np.argsort(parent_idx, kind="stable"))
    starts = offsets(np.bincount(parent_idx, minlength=num_lists))
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)
