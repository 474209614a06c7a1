"""Remove verbatim duplicates of earlier passages, using difference-cover anchors.

A difference cover is a set of residues modulo a period such that every residue is the difference of
two members. For any two copies of a passage, there is an offset smaller than the period at which
both fall on a cover position. It is therefore enough to hash short anchors at those positions:
every repeated window shares an anchor with its duplicate at the same offset. Only shared anchors
are extended to full windows. All occurrences are extended together and compared by grouping,
because pairwise extension would be quadratic in the number of copies.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapstead.functions.batch import arrow_batch_udf
from mapstead.functions.ragged import indices_to_mask, offsets, expand_ranges
from mapstead.llm.corpus import deduplicate_documents, total_text_bytes
from mapstead.llm.findings import Findings
from mapstead.llm.occurrences import Occurrences, find_repeated_positions
from mapstead.llm.spans import SPANS_TYPE, span_mask, explode_lists, span_column
from mapstead.llm.text import RollingHasher, Texts, Words, chunks

# Perfect difference sets (Singer, 1938), keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Average size of a word plus its separator in typical prose. Affects only the bucket count.
BYTES_PER_WORD = 6


@dataclass(frozen=True)
class AnchorLayout:
    """Anchor placement for a given window length."""

    window: int

    @property
    def period(self) -> int:
        """Largest period that keeps anchors at least a third of a window, for selectivity."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(1, 2 * self.window // 3)
        )

    @property
    def length(self) -> int:
        """Anchor length in words. An anchor starting in a window's first period fits the window."""
        return self.window - self.period + 1

    def anchors(self, documents: pa.RecordBatch) -> Occurrences:
        """Return the hashed anchors at all cover positions."""
        words = Words.of(Texts.of(documents["text"]))
        row, start = expand_ranges(
            words.bounds[:-1], np.maximum(words.counts - self.length + 1, 0)
        )
        position = start - words.bounds[row]
        in_cover = indices_to_mask(list(DIFFERENCE_COVERS[self.period]), self.period)[
            position % self.period
        ]
        row = row[in_cover]
        start = start[in_cover]
        position = position[in_cover]
        key = RollingHasher(words.hashes())(start, start + self.length)
        return Occurrences(documents["doc_id"].to_numpy()[row], position, key, key)

    def extensions(self, documents: pa.RecordBatch) -> Occurrences:
        """Return the hashed full windows that start in each document's ``anchored`` spans."""
        words = Words.of(Texts.of(documents["text"]))
        row, spans = explode_lists(documents["anchored"])
        span_starts, span_ends = (field.to_numpy() for field in spans.flatten())
        span_ends = np.minimum(span_ends, words.counts[row] - self.window + 1)
        span_index, position = expand_ranges(
            span_starts, np.maximum(span_ends - span_starts, 0)
        )
        row = row[span_index]
        start = words.bounds[row] + position
        hasher = RollingHasher(words.hashes())
        key = hasher(start, start + self.window)
        prefix_hash = hasher(start, start + self.window - 1)
        return Occurrences(
            documents["doc_id"].to_numpy()[row], position, key, key ^ prefix_hash
        )


def _make_spans_udf(before: int, after: int):
    """Build a UDF that expands a list of positions into the merged spans around them."""

    @arrow_batch_udf(SPANS_TYPE)
    def positions_to_spans(positions: pa.Array) -> pa.Array:
        row, position = explode_lists(positions)
        position = position.to_numpy()
        return span_column(
            row, np.maximum(position - before, 0), position + after, len(positions)
        )

    return positions_to_spans


def _find_repeated_spans(documents: DataFrame, window: int) -> DataFrame:
    layout = AnchorLayout(window)
    anchor_density = len(DIFFERENCE_COVERS[layout.period]) / layout.period
    estimated_count = anchor_density * total_text_bytes(documents) / BYTES_PER_WORD
    shared_anchors = find_repeated_positions(
        documents, layout.anchors, estimated_count, with_earliest=True
    )
    window_starts = _make_spans_udf(layout.period - 1, 1)("positions")
    candidates = Findings(
        shared_anchors.select("doc_id", window_starts.alias("anchored")),
        windows=F.expr(
            "nvl(sum(aggregate(anchored, 0L, (n, s) -> n + s.end - s.start)), 0)"
        ),
    )
    duplicates = find_repeated_positions(
        candidates.join(documents),
        layout.extensions,
        candidates.metrics["windows"],
        with_earliest=False,
    )
    return duplicates.select(
        "doc_id", _make_spans_udf(0, window)("positions").alias("spans")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for documents in chunks(batches):
        words = Words.of(Texts.of(documents["text"]))
        keep_mask = ~span_mask(documents["spans"], words.bounds)
        bounds = offsets(keep_mask)[words.bounds]
        text = pc.binary_join(
            pa.ListArray.from_arrays(bounds, words.column().filter(keep_mask)), b" "
        )
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(bounds),
                "spans": documents["spans"],
                "text": text.view(pa.string()),
            }
        )


def remove_repeated_words(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences are ordered
    by document id, then position, and the first is kept. Sequences are matched against the original
    input and never cross document boundaries.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word offsets, and the
    ``text`` of the remaining words joined by spaces. Nothing is removed from null or empty texts,
    or those shorter than ``window``. Rows with a null id are dropped, rows are deduplicated by id,
    and other columns are ignored. Empty input yields an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    documents = deduplicate_documents(documents)
    return (
        Findings(_find_repeated_spans(documents, window))
        .join(documents, "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_words long, n_removed long, "
            "spans array<struct<start: long, end: long>>, text string",
        )
    )
