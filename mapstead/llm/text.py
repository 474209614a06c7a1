"""Executor-side helpers that represent text batches as flat arrays of bytes, words and hashes."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mapstead.functions.ragged import changes, offsets, expand_ranges

# Bytes of text per vectorised step; small enough for the working arrays to stay in CPU cache.
CHUNK_BYTES = 1 << 19

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixer, making every output bit pseudorandom."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


class RollingHasher:
    """Hashes any contiguous subarray in constant time using polynomial prefix sums."""

    def __init__(self, values: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.full(len(values) + 1, base, np.uint64).cumprod()

        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * compute_powers(GOLDEN_GAMMA)[:-1], out=self._sums[1:])
        self._inverse_powers = compute_powers(pow(GOLDEN_GAMMA, -1, 1 << 64))

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, row_bytes: int = 16
) -> Iterator[slice]:
    """Split rows into slices of about ``max_bytes``, counting ``row_bytes`` of overhead per row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + row_bytes
    starts = np.flatnonzero(changes(offsets(sizes)[:-1] // max_bytes))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``max_bytes`` in their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], max_bytes)
    )


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def binary_column(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column by splitting ``values`` at the given element offsets."""
    byte_offsets = row_offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(row_offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_column(matrix: np.ndarray) -> pa.Array:
    """Build an Arrow binary column holding the raw bytes of each matrix row."""
    return binary_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in a flat byte buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, bounds, data = column.buffers()
        bounds = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - ord("A") < 26
        return Texts(self.data + is_upper * np.uint8(ord("a") - ord("A")), self.bounds)


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than ASCII whitespace (space, and tab through carriage return)."""
    return (data != ord(" ")) & (data - ord("\t") > 4)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all non-ASCII bytes."""
    return ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data > 0x7F)


@dataclass(frozen=True)
class Words:
    """Word offsets into a flat byte buffer.

    Word ``j`` is ``data[starts[j]:ends[j]]``. The words of text ``i`` start at index ``bounds[i]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, is_word_byte: Callable = is_not_space) -> "Words":
        """Split each text into maximal runs of bytes that satisfy ``is_word_byte``."""
        word_mask = is_word_byte(texts.data)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return cls(texts.data, starts, ends, np.searchsorted(starts, texts.bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def column(self) -> pa.Array:
        """Return the words as an Arrow binary column."""
        boundaries = np.append(
            np.column_stack((self.starts, self.ends)), len(self.data)
        )
        return binary_column(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte blocks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        range_idx, block_idx = expand_ranges(
            np.ones_like(long_word_idx), (lengths[long_word_idx] - 1) // 8
        )
        word_idx = long_word_idx[range_idx]
        byte_offsets = 8 * block_idx
        tail_blocks = blocks[self.starts[word_idx] + byte_offsets]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        np.add.at(
            hashes, word_idx, mix64(mix64(tail_blocks) + block_idx.view(np.uint64))
        )
        return mix64(hashes)


def hash_shingles(
    column: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row indices, hashes) for all ``width``-word shingles of the ASCII-lowercased texts.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words = Words.of(Texts.of(column).lowered())
    counts = words.counts
    row_idx, starts = expand_ranges(
        words.bounds[:-1], np.maximum(counts - width + 1, counts > 0)
    )
    return row_idx, RollingHasher(words.hashes())(
        starts, starts + np.minimum(counts, width)[row_idx]
    )
