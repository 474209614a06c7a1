"""Join operator results back to the documents while shuffling as little text as possible.

Results are broadcast if their measured size is small enough. Otherwise, a Bloom filter of their ids
is broadcast, and only the documents that pass it are shuffled. It is a blocked Bloom filter (Putze,
Sanders and Singler, 2007): each id sets one bit in every word of its block. The filter is stored as
a table with one row per block, so it is built with an aggregation and probed with a join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapstead.operators.skew import WORD_BYTES, Lookup
from mapstead.settings import BROADCAST_BYTES
from mapstead.workspace import materialize

BLOCK_WORDS = 8

# Broadcast size of one block, including its id and the hash table overhead.
BLOCK_BYTES = (BLOCK_WORDS + 4) * WORD_BYTES

# The false positive rate is about 0.1% at the target load and close to 100% at the maximum.
IDS_PER_BLOCK, MOST_IDS_PER_BLOCK = 32, 256

# An id's bit mask for each word, derived from six bits of a hash independent of the block hash.
_BLOOM_MASKS_SQL = {
    f"_word{word}": f"shiftleft(1L, int(shiftright(xxhash64(doc_id, 1), {6 * word}) & 63))"
    for word in range(BLOCK_WORDS)
}


def split_by_bloom_filter(
    documents: DataFrame, ids: DataFrame, num_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into (possible matches, definite non-matches) using a Bloom filter of ``ids``."""
    block_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).alias("_block")
    word_aggs = (
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in _BLOOM_MASKS_SQL.items()
    )
    bloom_filter = materialize(ids.groupBy(block_id).agg(*word_aggs))
    probed = documents.select("*", block_id).join(
        F.broadcast(bloom_filter), "_block", "left"
    )
    might_contain = F.expr(
        " AND ".join(
            f"(nvl({word}, 0) & {mask}) != 0" for word, mask in _BLOOM_MASKS_SQL.items()
        )
    )
    return tuple(
        probed.where(condition).drop("_block", *_BLOOM_MASKS_SQL)
        for condition in (might_contain, ~might_contain)
    )


class Findings:
    """Materialized results with at most one row per ``doc_id``, and their observed ``metrics``."""

    def __init__(self, rows: DataFrame, /, **metrics: Column):
        self._lookup = Lookup(rows, ids=F.count("*"), **metrics)
        self.rows, self.metrics = self._lookup.rows, self._lookup.metrics

    def join(self, documents: DataFrame, how: str = "inner") -> DataFrame:
        """Join deduplicated documents to their findings with an inner, left or left anti join.

        The join key is a unique long id on both sides, so there is no key skew.
        """
        if self._lookup.is_small:
            return self._lookup.join(documents, ["doc_id"], how)
        num_ids = self.metrics["ids"]
        findings = self.rows.hint("merge")
        max_blocks = BROADCAST_BYTES(documents.sparkSession) // BLOCK_BYTES
        if num_ids > max_blocks * MOST_IDS_PER_BLOCK:
            return documents.join(findings, "doc_id", how)
        candidates, unmatched = split_by_bloom_filter(
            documents, self.rows, min(max_blocks, math.ceil(num_ids / IDS_PER_BLOCK))
        )
        joined = candidates.join(findings, "doc_id", how)
        return (
            joined
            if how == "inner"
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )
