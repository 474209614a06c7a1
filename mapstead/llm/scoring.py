"""Score whole documents with a GRU language model trained on the corpus.

The most frequent words get dedicated symbols. Every other word maps to a *spelling bucket*, a hash
of its first two bytes. Within a bucket, word probabilities come from corpus counts with add-one
smoothing and one extra count for unseen words. A word's probability is therefore
P(class) * P(symbol | class) * P(word | symbol), and no word is out of vocabulary.

Training runs for one epoch using federated averaging (McMahan et al., 2017). Each round splits its
documents into shards, trains every shard from the same parameters, and averages the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapstead.functions.ragged import changes, list_array, offsets, sum_by_group
from mapstead.llm.corpus import deduplicate_documents
from mapstead.llm.gru import END_SYMBOL, Network
from mapstead.llm.text import Texts, Words, binary_column, chunks, batch_by_size, mix64
from mapstead.settings import BROADCAST_BYTES
from mapstead.workspace import materialize_with_metrics

SPELLING_BUCKETS = 256
NUM_CLASSES = 32

# Target tokens per training shard. Counting and scoring batch sizes are multiples of this.
SHARD_TOKENS = 1 << 20

# Estimated memory per word in the broadcast vocabulary.
BYTES_PER_COMMON_WORD = 32

_SPELLING_BUCKET_LOOKUP = (
    (mix64(np.arange(1 << 16)) % SPELLING_BUCKETS).astype(np.int16).reshape(256, 256)
)


def _tokenize(documents: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and spelling bucket of each word."""
    words = Words.of(Texts.of(documents["text"]).lowered())
    second_byte_idx = np.minimum(words.starts + 1, words.ends - 1)
    buckets = _SPELLING_BUCKET_LOOKUP[
        words.data[words.starts], words.data[second_byte_idx]
    ]
    row_idx = np.repeat(np.arange(len(documents)), words.counts)
    return row_idx, words.hashes().view(np.int64), buckets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def explode_words(documents: pa.RecordBatch) -> pa.RecordBatch:
        row_idx, hashes, buckets = _tokenize(documents)
        is_train = documents["learn"].take(row_idx)
        return pa.record_batch({"word": hashes, "spelling": buckets, "learn": is_train})

    aggs = [("spelling", "max"), ("learn", "sum"), ("learn", "count")]
    for group in batch_by_size(
        map(explode_words, chunks(batches)), len, 4 * SHARD_TOKENS
    ):
        counts = (
            pa.Table.from_batches(group)
            .group_by("word", use_threads=False)
            .aggregate(aggs)
        )
        columns = (
            counts["word"],
            counts["spelling_max"],
            counts["learn_sum"],
            counts["learn_count"],
        )
        columns = [column.cast(pa.int64()) for column in columns]
        yield from pa.table(columns, ["word", "spelling", "count", "seen"]).to_batches(
            1 << 16
        )


@dataclass(frozen=True)
class _Vocabulary:
    """Word-to-symbol mappings, plus the counts of words common enough to broadcast.

    ``weights`` holds each symbol's smoothed count, to which each word contributes its count plus one.
    """

    common: np.ndarray
    common_counts: np.ndarray
    common_symbols: np.ndarray
    spelling_symbols: np.ndarray
    weights: np.ndarray

    def class_bounds(self) -> np.ndarray:
        """Return class offsets that balance sqrt frequency, so frequent classes have few symbols."""
        sqrt_weights = np.sqrt(self.weights)
        classes = (
            NUM_CLASSES * (np.cumsum(sqrt_weights) - sqrt_weights) / sqrt_weights.sum()
        ).astype(int)
        return np.append(np.flatnonzero(changes(classes)), len(sqrt_weights))

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode each document as symbols, with common-word totals and rare words to join later."""
        common_index = pd.Index(self.common)
        log_counts = np.append(np.log10(self.common_counts + 1), 0)
        log_weights = np.log10(self.weights)
        for documents in chunks(batches):
            row_idx, hashes, buckets = _tokenize(documents)
            vocab_idx = common_index.get_indexer(hashes)
            is_common = vocab_idx >= 0
            word_log_counts = log_counts[vocab_idx]
            symbols = self.spelling_symbols[buckets]
            symbols[is_common] = self.common_symbols[vocab_idx[is_common]]
            num_rows = len(documents)
            words_per_doc = np.bincount(row_idx, minlength=num_rows)
            stream = np.insert(symbols, np.cumsum(words_per_doc), END_SYMBOL)
            yield pa.record_batch(
                {
                    "doc_id": documents["doc_id"],
                    "learn": documents["learn"],
                    "n_tokens": words_per_doc + 1,
                    "symbols": binary_column(stream, offsets(words_per_doc + 1)),
                    "log_weights": sum_by_group(
                        row_idx, log_weights[symbols], num_rows
                    ),
                    "log_counts": sum_by_group(row_idx, word_log_counts, num_rows),
                    "n_known": np.bincount(
                        row_idx[word_log_counts > 0], minlength=num_rows
                    ),
                    "rare": list_array(
                        row_idx[~is_common], pa.array(hashes[~is_common]), num_rows
                    ),
                }
            )


def _build_vocabulary(
    counts_df: DataFrame, total_words: int, num_train_docs: int, vocab_size: int
) -> _Vocabulary:
    """Build a vocabulary from the top ``vocab_size`` words and frequent words that fit a broadcast."""
    max_words = max(1, BROADCAST_BYTES(counts_df.sparkSession) // BYTES_PER_COMMON_WORD)
    is_frequent = F.col("seen") >= total_words / max_words
    top_words_df = counts_df.orderBy(F.desc("count"), "word").limit(vocab_size)
    common = (
        counts_df.where(is_frequent)
        .union(top_words_df.where(~is_frequent))
        .drop("seen")
        .toArrow()
    )
    common = common.sort_by([("count", "descending"), ("word", "ascending")])
    hashes, buckets, counts = (
        common[name].to_numpy() for name in ("word", "spelling", "count")
    )
    bucket_weights = np.ones(SPELLING_BUCKETS)
    bucket_totals_df = (
        counts_df.where("count > 0").groupBy("spelling").agg(F.sum(F.col("count") + 1))
    )
    for bucket, weight in bucket_totals_df.collect():
        bucket_weights[bucket] += weight

    top_k = min(vocab_size, np.count_nonzero(counts))
    bucket_weights -= sum_by_group(
        buckets[:top_k], counts[:top_k] + 1, SPELLING_BUCKETS
    )
    weights = np.concatenate((bucket_weights, counts[:top_k] + 1))
    order = np.argsort(-weights, kind="stable")
    symbols = (END_SYMBOL + 1 + np.argsort(order)).astype(np.uint16)
    common_symbols = np.concatenate(
        (symbols[SPELLING_BUCKETS:], symbols[buckets[top_k:]])
    )
    weights = np.append(num_train_docs + 1, weights[order])
    return _Vocabulary(
        hashes, counts, common_symbols, symbols[:SPELLING_BUCKETS], weights
    )


def _train_shard(
    shard: pa.Table, network: Network, parameters: np.ndarray, rate: float
) -> pa.Table:
    stream = Texts.of(shard.sort_by("lot")["symbols"]).data.view(np.uint16)
    trained_params = pa.array(
        [network.train(parameters, stream, rate)], pa.list_(pa.float32())
    )
    return pa.table({"tokens": [len(stream)], "parameters": trained_params})


def _train_round(train_df: DataFrame, shards: int, train_fn: partial) -> np.ndarray:
    """Train each shard and average the resulting parameters, weighted by token count."""
    averaged_df = (
        train_df.select(
            "lot", "symbols", F.pmod(F.xxhash64("lot"), F.lit(shards)).alias("shard")
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: train_fn(shard), "tokens long, parameters array<float>"
        )
        .selectExpr("tokens", "posexplode(parameters) AS (place, value)")
        .groupBy("place")
        .agg(F.expr("float(sum(double(value) * tokens) / sum(tokens)) AS value"))
    )
    return averaged_df.toArrow().sort_by("place")["value"].to_numpy()


def _compute_likelihoods(
    batches: Iterator[pa.RecordBatch], network: Network, parameters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for group in batch_by_size(
        batches, lambda batch: batch["symbols"].nbytes // 2, 2 * SHARD_TOKENS
    ):
        documents = pa.Table.from_batches(group)
        symbols = Texts.of(documents["symbols"])
        log_probs = network.log_likelihoods(
            parameters, symbols.data.view(np.uint16), symbols.bounds // 2
        )
        documents = documents.drop_columns("symbols")
        yield from documents.append_column(
            "log_symbols", [log_probs / math.log(10)]
        ).to_batches()


def score_documents(
    documents_df: DataFrame,
    train_filter: Column,
    vocab_size: int = 1_792,
    hidden_size: int = 16,
    num_rounds: int = 4,
    rate: float = 0.04,
) -> DataFrame:
    """Train on the documents matching ``train_filter``, then score all documents.

    Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Words are
    identified by a 64-bit hash. The network has ``hidden_size`` hidden units and dedicated symbols
    for up to ``vocab_size`` words. ``rate`` is the learning rate at the start of each of the
    ``num_rounds`` rounds.

    Returns ``doc_id``, ``learned`` (whether the document was used for training), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, and two log10 probabilities of the full
    text: ``base_score`` from an add-one-smoothed unigram model and ``score`` from the network.

    A null or empty text consists of only the end token. Without training data, all symbols are
    equally likely. Rows with a null id are dropped and the rest are deduplicated by id. Other
    columns are used only by ``train_filter``. Empty input produces empty output.
    """
    if not 0 <= vocab_size < (1 << 16) - SPELLING_BUCKETS:
        raise ValueError(
            "The named words and the spellings must fit in 16-bit symbols."
        )
    is_train = F.coalesce(train_filter, F.lit(False)).alias("learn")
    documents_df = deduplicate_documents(
        documents_df.select("doc_id", "text", is_train), "learn"
    )
    num_train_docs = documents_df.where("learn").count()
    counts_df, totals = materialize_with_metrics(
        documents_df.mapInArrow(
            _count_words, "word long, spelling long, count long, seen long"
        )
        .groupBy("word")
        .agg(
            *map(
                F.expr, ("max(spelling) spelling", "sum(count) count", "sum(seen) seen")
            )
        ),
        seen=F.expr("nvl(sum(seen), 0)"),
        learned=F.expr("nvl(sum(count), 0)"),
        distinct=F.expr("count_if(count > 0)"),
    )
    train_tokens = totals["learned"] + num_train_docs
    train_types = totals["distinct"] + (num_train_docs > 0)

    vocabulary = _build_vocabulary(
        counts_df, totals["seen"], num_train_docs, vocab_size
    )
    encoded_df = documents_df.mapInArrow(
        vocabulary.encode,
        "doc_id long, learn boolean, n_tokens long, symbols binary, "
        "log_weights double, log_counts double, n_known long, rare array<long>",
    )
    assigned_round = F.when(
        F.col("learn"), F.pmod(F.xxhash64("doc_id"), F.lit(num_rounds))
    )
    encoded_df, metrics = materialize_with_metrics(
        encoded_df, turns=F.collect_set(assigned_round)
    )

    network = Network(vocabulary.class_bounds(), hidden_size)
    parameters = network.initial(vocabulary.weights)
    shards = math.ceil(train_tokens / num_rounds / SHARD_TOKENS)
    for round_idx in sorted(metrics["turns"]):
        train_df = encoded_df.where(assigned_round == round_idx).withColumn(
            "lot", F.xxhash64("doc_id")
        )
        train_fn = partial(
            _train_shard, network=network, parameters=parameters, rate=rate
        )
        parameters = _train_round(train_df, shards, train_fn)

    doc_totals_df = encoded_df.drop("rare", "symbols")
    scored_df = encoded_df.drop("rare").mapInArrow(
        partial(_compute_likelihoods, network=network, parameters=parameters),
        f"{doc_totals_df.schema.toDDL()}, log_symbols double",
    )
    # All frequent words are in the broadcast vocabulary, so this join has no hot keys.
    rare_totals_df = (
        encoded_df.select("doc_id", F.explode("rare").alias("word"))
        .join(counts_df.where("count > 0"), "word")
        .groupBy("doc_id")
        .agg(
            F.expr("count(*) AS rare_known"),
            F.expr("sum(log10(count + 1)) AS rare_log_counts"),
        )
    )
    log_counts = F.expr("log_counts + nvl(rare_log_counts, 0)") + math.log10(
        num_train_docs + 1
    )
    log_total = math.log10(train_tokens + train_types + 1)
    log_weights = F.col("log_weights") + math.log10(vocabulary.weights[END_SYMBOL])
    return scored_df.join(rare_totals_df, "doc_id", "left").select(
        "doc_id",
        F.col("learn").alias("learned"),
        "n_tokens",
        (F.expr("n_known + nvl(rare_known, 0)") + int(num_train_docs > 0)).alias(
            "n_known"
        ),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("log_symbols") + log_counts - log_weights).alias("score"),
    )
