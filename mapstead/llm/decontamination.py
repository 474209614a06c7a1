"""Detect benchmark contamination in a training corpus by binary search over suffix arrays.

Each task builds a word-level suffix array for each document shard it reads, then searches it for
every suffix of every benchmark item. The corpus is never shuffled. The benchmark is sent to the
tasks in blocks of bounded size, with one pass over the corpus per block.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapstead.functions.ragged import (
    list_array,
    expand_ranges,
    chunk_slices,
    struct_array,
)
from mapstead.llm.corpus import deduplicate_documents, total_text_bytes
from mapstead.llm.findings import Findings
from mapstead.llm.suffix_array import build_suffix_array
from mapstead.llm.text import Texts, Words, chunks, is_alphanumeric
from mapstead.settings import BROADCAST_BYTES
from mapstead.workspace import materialize

SHARD_BYTES = 1 << 21

# Upper bound on the size of a block's arrays, as a multiple of its text size.
BLOCK_EXPANSION = 16

# Reserved symbols for terminators and out-of-vocabulary words. Word ids start at _FIRST_WORD.
_ITEM_END, _OTHER, _FIRST_WORD = 0, 1, 2

_MATCHES_SCHEMA = """doc_id long, n_words long,
    matches array<struct<start: long, length: long, item_id: string, item_start: long>>"""

_MATCHED_WORD_COUNT_SQL = """aggregate(
    matches,
    named_struct('words', 0L, 'reach', 0L),
    (seen, m) -> named_struct(
        'words', seen.words + greatest(0L, m.start + m.length - greatest(m.start, seen.reach)),
        'reach', greatest(seen.reach, m.start + m.length))
).words"""


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> Words:
    return Words.of(Texts.of(texts).lowered(), is_alphanumeric)


def _append_terminators(
    symbols: np.ndarray, offsets: np.ndarray, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each text and return the updated symbols and offsets."""
    return np.insert(symbols, offsets[1:], terminator), offsets + np.arange(
        len(offsets)
    )


class _DocumentShard:
    """Suffix array over a shard of documents, encoded with a benchmark block's vocabulary."""

    def __init__(self, words: Words, vocabulary: pa.Array):
        word_ids = pc.index_in(words.column(), vocabulary).fill_null(
            _OTHER - _FIRST_WORD
        )
        self.symbols, self.bounds = _append_terminators(
            word_ids.to_numpy() + _FIRST_WORD, words.bounds, _OTHER
        )
        self.suffixes = build_suffix_array(self.symbols)

    def bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, symbol: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose symbol at ``depth`` is >= ``symbol``."""
        low, high = low.copy(), high.copy()
        while (pending := np.flatnonzero(low < high)).size:
            mid = (low[pending] + high[pending]) >> 1
            is_less = self.symbols[self.suffixes[mid] + depth] < symbol[pending]
            low[pending] = np.where(is_less, mid + 1, low[pending])
            high[pending] = np.where(is_less, high[pending], mid)
        return low


class _BenchmarkBlock:
    """A block of tokenized benchmark items, with the minimum match length for each suffix."""

    def __init__(self, items: pa.Table, window: int):
        words = _tokenize(items["text"])
        encoded = words.column().dictionary_encode()
        word_ids = encoded.indices.to_numpy() + _FIRST_WORD
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.symbols, self.bounds = _append_terminators(
            word_ids, words.bounds, _ITEM_END
        )
        self.needed = np.repeat(
            np.clip(words.counts, 1, window), words.counts + 1
        ).astype(np.int32)

    def _maximal_matches(
        self, shard: _DocumentShard
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of (shard position, block position, length) for the maximal matches.

        Each benchmark suffix is a query whose suffix array range is narrowed one word at a time.
        Suffixes eliminated at a given depth share a prefix of exactly that length with the query.
        """
        queries = np.flatnonzero(self.symbols != _ITEM_END)
        low = np.zeros_like(queries)
        high = np.full_like(queries, len(shard.suffixes))
        yield low[:0], low[:0], low[:0]
        depth = 0
        while queries.size:
            word_ids = self.symbols[queries + depth]
            next_low = shard.bisect(low, high, depth, word_ids)
            next_high = shard.bisect(next_low, high, depth, word_ids + 1)
            for start, end in (low, next_low), (next_high, high):
                matched = np.flatnonzero(
                    (start < end) & (self.needed[queries] <= depth)
                )
                for chunk in (
                    chunk_slices((end - start)[matched]) if matched.size else ()
                ):
                    range_idx, rank = expand_ranges(
                        start[matched[chunk]], (end - start)[matched[chunk]]
                    )
                    shard_pos = shard.suffixes[rank]
                    block_pos = queries[matched[chunk]][range_idx]
                    is_maximal = (
                        shard.symbols[shard_pos - 1] != self.symbols[block_pos - 1]
                    )
                    yield shard_pos[is_maximal], block_pos[is_maximal], np.full(
                        is_maximal.sum(), depth
                    )
            active = next_low < next_high
            queries = queries[active]
            low = next_low[active]
            high = next_high[active]
            depth = depth + 1

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with each document's id, word count and matches against this block."""
        for documents in chunks(batches, SHARD_BYTES):
            words = _tokenize(documents["text"])
            shard = _DocumentShard(words, self.vocabulary)
            shard_pos, block_pos, length = map(
                np.concatenate, zip(*self._maximal_matches(shard))
            )
            row_idx = np.searchsorted(shard.bounds, shard_pos, "right") - 1
            item_idx = np.searchsorted(self.bounds, block_pos, "right") - 1
            matches = struct_array(
                start=shard_pos - shard.bounds[row_idx],
                length=length,
                item_id=self.item_ids.take(item_idx),
                item_start=block_pos - self.bounds[item_idx],
            )
            yield pa.record_batch(
                {
                    "doc_id": documents["doc_id"],
                    "n_words": words.counts,
                    "matches": list_array(row_idx, matches, len(documents)),
                }
            )


def _find_matches(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    num_blocks = math.ceil(
        BLOCK_EXPANSION * total_text_bytes(items) / BROADCAST_BYTES(items.sparkSession)
    )

    def search_block(block: DataFrame) -> DataFrame:
        return documents.mapInArrow(
            _BenchmarkBlock(block.toArrow(), window).search, _MATCHES_SCHEMA
        )

    if num_blocks <= 1:
        return search_block(items)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    block_results = [
        materialize(search_block(items.where(block_id == i))) for i in range(num_blocks)
    ]
    return (
        reduce(DataFrame.union, block_results)
        .groupBy("doc_id", "n_words")
        .agg(F.flatten(F.collect_list("matches")).alias("matches"))
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find passages from ``benchmark`` (``item_id``, ``text``) in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    is a maximal sequence of consecutive words shared by a document and an item. It is reported if
    it has at least ``window`` words or covers the whole of a shorter item.

    Returns ``doc_id``, ``n_words``, the sorted ``matches`` (``start``, ``length``, ``item_id``,
    ``item_start``, measured in words) and ``n_hit``, the number of words covered by any match. Null
    and empty texts have no words or matches. Duplicate items are removed, and items without an id
    are reported with a null ``item_id``. Documents are deduplicated by ``doc_id``, and those with a
    null id are dropped. Other columns are ignored, and empty input produces an empty result.
    """
    return (
        _find_matches(deduplicate_documents(documents), benchmark, window)
        .withColumn("matches", F.sort_array("matches"))
        .withColumn("n_hit", F.expr(_MATCHED_WORD_COUNT_SQL))
    )


def longest_matches(contamination: DataFrame) -> DataFrame:
    """Return each leaked item's longest match and its location, breaking ties by earliest location."""
    sort_key = F.struct(
        (-F.col("length")).alias("order"), "doc_id", "start", "item_start", "length"
    )
    return (
        contamination.select("doc_id", F.inline("matches"))
        .groupBy("item_id")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "item_id", "best.length", "best.doc_id", "best.start", "best.item_start"
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *carried: str, window: int = 10
) -> DataFrame:
    """Drop documents with any :func:`find_contamination` match, keeping the ``carried`` columns."""
    documents = deduplicate_documents(documents, *carried)
    matches = _find_matches(documents.select("doc_id", "text"), benchmark, window)
    contaminated = Findings(matches.where("size(matches) > 0").select("doc_id"))
    return contaminated.join(documents, "left_anti")
