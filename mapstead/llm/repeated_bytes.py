"""Remove all repeated byte strings of a given length, using a sharded suffix array.

A window is the first ``length`` bytes of a suffix. It is repeated if and only if an adjacent suffix
in sorted order shares it, so only suffixes that could share a window need to be sorted together.
Suffixes are therefore sharded by their window's minimizer, the minimum hash of its fixed-size
substrings. Consecutive windows usually share a minimizer and are shuffled as one text segment;
segments with a unique minimizer cannot match and are pruned before the shuffle. Each shard is
sorted with the difference-cover algorithm and adjacent prefixes are compared byte by byte. Hashes
are used only for sharding, so the result is exact.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapstead.functions.ragged import changes, offsets, expand_ranges, chunk_slices
from mapstead.llm.corpus import deduplicate_documents, total_text_bytes
from mapstead.llm.findings import Findings
from mapstead.llm.occurrences import Occurrences, find_repeated_positions
from mapstead.llm.spans import span_mask, explode_lists, merge_spans, merged
from mapstead.llm.suffix_array import build_suffix_array
from mapstead.llm.text import RollingHasher, Texts, binary_column, chunks
from mapstead.operators.skew import Lookup
from mapstead.workspace import materialize, materialize_with_metrics

# Target bytes of text per suffix array. Sorting is fastest when the arrays fit in the CPU cache.
SHARD_BYTES = 1 << 16

# A minimizer with more than this many shards' worth of text is treated as skewed and split further.
SKEW_THRESHOLD_SHARDS = 4

# The minimizer of periodic text never changes, so segments are capped at this multiple of the
# normal maximum segment length.
LONGEST_SEGMENTS = 128

_SEGMENT_SCHEMA = "doc_id long, start long, minimizer long, size long, text binary"


class Segments(NamedTuple):
    """Runs of consecutive windows that share a minimizer. ``start`` is relative to the batch."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    minimizer: np.ndarray
    recurs_inside: np.ndarray


@dataclass(frozen=True)
class Segmenter:
    """Splits texts into segments by the ``gram``-byte minimizer of each ``length``-byte window."""

    length: int
    gram: int

    @property
    def choices(self) -> int:
        """Number of candidate minimizers per window."""
        return self.length - self.gram + 1

    def finer(self) -> "Segmenter":
        """Return a segmenter with longer, more selective minimizers, up to the window length."""
        return Segmenter(self.length, self.length - self.choices // 3)

    def _segments(self, texts: Texts) -> Segments:
        if len(texts.data) < self.length:
            empty = np.zeros(0, np.int64)
            return Segments(
                empty, empty, empty, empty.astype(np.uint64), empty.astype(bool)
            )
        gram_hashes = RollingHasher(texts.data)(
            slice(-self.gram), slice(self.gram, None)
        )
        minima, width = gram_hashes, 1
        while step := min(width, self.choices - width):
            minima, width = np.minimum(minima[:-step], minima[step:]), width + step

        last_starts = texts.bounds[1:] - self.length
        sizes = np.diff(texts.bounds)
        max_windows = LONGEST_SEGMENTS * self.choices
        row, split_index = expand_ranges(np.zeros_like(sizes), -(-sizes // max_windows))
        forced_edges = np.concatenate(
            (texts.bounds[row] + split_index * max_windows, last_starts + 1)
        )
        is_edge = np.append(changes(minima), True)
        is_edge[np.clip(forced_edges, 0, len(minima))] = True
        edges = np.flatnonzero(is_edge)
        start = edges[:-1]
        row = np.searchsorted(texts.bounds, start, "right") - 1
        # Two windows in the same segment can be equal only if the minimizer recurs within it.
        is_recurrence = (gram_hashes[self.choices - 1 :] == minima) & ~is_edge[:-1]
        recurs = np.logical_or.reduceat(is_recurrence, start)
        in_bounds = start <= last_starts[row]
        return Segments(
            *(a[in_bounds] for a in (row, start, np.diff(edges), minima[start], recurs))
        )

    def minimizers(self, documents: pa.RecordBatch) -> Occurrences:
        """Return each segment's minimizer, emitted twice if it recurs within the segment."""
        texts = Texts.of(documents["text"])
        segments = self._segments(texts)
        indices = np.repeat(np.arange(len(segments.row)), 1 + segments.recurs_inside)
        row = segments.row[indices]
        key = segments.minimizer[indices]
        position = segments.start[indices] - texts.bounds[row]
        return Occurrences(documents["doc_id"].to_numpy()[row], position, key, key)

    def extract(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the text segments that start at each document's ``positions``."""
        for documents in chunks(batches):
            texts = Texts.of(documents["text"])
            segments = self._segments(texts)
            row, position = explode_lists(documents["positions"])
            selected = np.flatnonzero(
                np.isin(segments.start, texts.bounds[row] + position.to_numpy())
            )
            sizes = segments.windows[selected] + self.length - 1
            for chunk in chunk_slices(sizes):
                row = segments.row[selected[chunk]]
                start = segments.start[selected[chunk]]
                data = texts.data[expand_ranges(start, sizes[chunk])[1]]
                yield pa.record_batch(
                    {
                        "doc_id": documents["doc_id"].take(row),
                        "start": start - texts.bounds[row],
                        "minimizer": segments.minimizer[selected[chunk]].view(np.int64),
                        "size": sizes[chunk],
                        "text": binary_column(data, offsets(sizes[chunk])),
                    }
                )


def _repeats_in_shard(shard: pa.Table, length: int) -> pa.Table:
    """Sort a shard's suffixes and return the ranges where adjacent suffixes share a window."""
    texts = Texts.of(shard["text"])
    sizes = np.diff(texts.bounds)
    segment = np.repeat(np.arange(len(sizes)), sizes)
    is_window_start = np.arange(len(segment)) + length <= np.repeat(
        texts.bounds[1:], sizes
    )
    suffixes = build_suffix_array(texts.data.astype(np.int64) + 1)
    suffixes = suffixes.compress(is_window_start[suffixes])

    is_repeated = np.zeros(len(segment), bool)
    prefixes = sliding_window_view(texts.data, length)
    for chunk in chunk_slices(np.full(len(suffixes), length)):
        neighbours = suffixes[chunk.start : chunk.stop + 1]
        windows = prefixes[neighbours]
        matches = np.flatnonzero((windows[1:] == windows[:-1]).all(axis=1))
        is_repeated[neighbours[matches]] = is_repeated[neighbours[matches + 1]] = True

    positions = np.flatnonzero(is_repeated)
    segment, start, end = merged(segment[positions], positions, positions + length)
    shift = shard["start"].to_numpy()[segment] - texts.bounds[segment]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(segment),
            "start": start + shift,
            "end": end + shift,
        }
    )


def _find_repeats_by_suffix_sort(
    segments: DataFrame, shards: int, length: int
) -> DataFrame:
    shard_id = F.pmod(F.xxhash64("minimizer"), F.lit(shards)).alias("shard")
    return (
        segments.select(shard_id, "doc_id", "start", "text")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _repeats_in_shard(shard, length),
            "doc_id long, start long, end long",
        )
    )


def _merge_document_spans(repeats: DataFrame) -> DataFrame:
    """Merge ranges (``doc_id``, ``start``, ``end``) into each document's maximal ``spans``."""
    grouped = repeats.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return grouped.withColumn("spans", merge_spans("spans"))


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds all repeated windows. Each method returns (``doc_id``, ``start``, ``end``) ranges."""

    segmenter: Segmenter
    shard_bytes: int

    def in_documents(self, documents: DataFrame) -> DataFrame:
        """Extract the segments with a non-unique minimizer and search them for repeats."""
        segmenter = self.segmenter
        estimated_count = 2 * total_text_bytes(documents) / (segmenter.choices + 1)
        candidates = find_repeated_positions(
            documents, segmenter.minimizers, estimated_count, with_earliest=True
        )
        segments = (
            Findings(candidates)
            .join(documents)
            .mapInArrow(segmenter.extract, _SEGMENT_SCHEMA)
        )
        segments, metrics = materialize_with_metrics(
            segments, bytes=F.expr("nvl(sum(size), 1)")
        )
        shards = math.ceil(metrics["bytes"] / self.shard_bytes)
        return self._in_segments(
            segments, shards, partial(self._in_crowds, shards=shards)
        )

    def _in_segments(
        self, segments: DataFrame, shards: int, handle_skew: Callable
    ) -> DataFrame:
        """Suffix-sort segments by shard, passing those of skewed minimizers to ``handle_skew``."""
        hot_keys = Lookup(
            segments.groupBy("minimizer")
            .agg(F.sum("size").alias("bytes"))
            .where(F.col("bytes") > SKEW_THRESHOLD_SHARDS * self.shard_bytes)
            .select("minimizer")
        )
        if hot_keys.is_empty:
            return _find_repeats_by_suffix_sort(segments, shards, self.segmenter.length)
        skewed, unskewed = (
            hot_keys.join(segments, ["minimizer"], how) for how in ("semi", "anti")
        )
        return _find_repeats_by_suffix_sort(
            unskewed, shards, self.segmenter.length
        ).union(handle_skew(skewed))

    def _in_crowds(self, segments: DataFrame, shards: int) -> DataFrame:
        """Deduplicate skewed segments before searching; duplicates count as fully repeated."""
        segments = segments.withColumn("digest", F.unhex(F.sha2("text", 256)))
        distinct = materialize(
            segments.groupBy("digest", "minimizer", "size", "text")
            .agg(F.count("*").alias("copies"))
            .selectExpr("*", "monotonically_increasing_id() AS doc_id", "0L AS start")
        )
        partial_repeats = self._in_segments(
            distinct, shards, partial(self._finer, shards=shards)
        )
        spans_expr = "IF(copies > 1, array(struct(start, size AS end)), spans) AS spans"
        spans_by_digest = distinct.join(
            _merge_document_spans(partial_repeats), "doc_id", "left"
        ).selectExpr("digest", spans_expr)
        return (
            Lookup(spans_by_digest.where("spans IS NOT NULL"))
            .join(segments.selectExpr("digest", "doc_id", "start AS shift"), ["digest"])
            .select("doc_id", "shift", F.inline("spans"))
            .selectExpr("doc_id", "start + shift AS start", "end + shift AS end")
        )

    def _finer(self, segments: DataFrame, shards: int) -> DataFrame:
        """Treat distinct skewed segments as documents and split them with longer minimizers."""
        if self.segmenter.choices == 1:
            return _find_repeats_by_suffix_sort(segments, shards, self.segmenter.length)
        finder = _RepeatFinder(self.segmenter.finer(), self.shard_bytes)
        return finder.in_documents(segments.select("doc_id", "text"))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for documents in chunks(batches):
        texts = Texts.of(documents["text"])
        keep_mask = ~span_mask(documents["spans"], texts.bounds)
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"],
                "n_bytes": np.diff(texts.bounds),
                "spans": documents["spans"],
                "kept": binary_column(
                    texts.data[keep_mask], offsets(keep_mask)[texts.bounds]
                ),
            }
        )


def remove_repeated_bytes(
    documents: DataFrame, length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Substrings are
    matched against the original input and never cross document boundaries. ``shard_bytes`` controls
    partitioning and does not affect the result.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets, and the ``kept``
    bytes, which are binary because a removal may split a multi-byte character. Nothing is removed
    from null or empty texts, or those shorter than ``length``. Rows with a null id are dropped,
    rows are deduplicated by id, and other columns are ignored. Empty input yields an empty result.
    """
    if length < 1:
        raise ValueError("A repeated string needs at least one byte.")
    documents = deduplicate_documents(documents)
    finder = _RepeatFinder(Segmenter(length, math.ceil(length / 3)), shard_bytes)
    return (
        Findings(_merge_document_spans(finder.in_documents(documents)))
        .join(documents, "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
        )
    )
