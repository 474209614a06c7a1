"""Test the GRU numerically, and document scoring with reference token counts and held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mapstead.functions.ragged import offsets
from mapstead.llm import reports
from mapstead.llm.gru import END_SYMBOL, Network
from mapstead.llm.scoring import score_documents
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    lower,
    sample_folder,
    sample_texts,
    with_edge_case_rows,
    split_words,
)

NETWORK = Network(np.array([0, 1, 4, 7]), hidden=3, window=4)
PARAMETERS = np.random.default_rng(1).normal(0, 0.7, len(NETWORK.initial(np.ones(7))))


def assert_counts(actual, texts, train_ids):
    tokens_by_id = {
        doc_id: [*split_words(lower(text)), None] for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens_by_id[doc_id])
    total = counts.total()
    assert actual.keys() == texts.keys()
    for doc_id, tokens in tokens_by_id.items():
        unigram_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        in_vocab_count = sum(token in counts for token in tokens)
        assert actual[doc_id][2:6] == (
            len(tokens),
            in_vocab_count,
            total,
            pytest.approx(unigram_score),
        )
        assert -math.inf < actual[doc_id].score < 0


def test_backpropagation_matches_numerical_gradient():
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, 7, (6, 5))
    state = rng.uniform(-1, 1, (3, 5))

    def loss(parameters):
        return -NETWORK.advance(NETWORK.weights(parameters), symbols, state)[0].sum()

    gradient = np.zeros_like(PARAMETERS)
    NETWORK.advance(
        NETWORK.weights(PARAMETERS), symbols, state, NETWORK.weights(gradient)
    )
    perturbations = 1e-6 * np.eye(len(PARAMETERS))
    numerical_gradient = [
        (loss(PARAMETERS + delta) - loss(PARAMETERS - delta)) / 2e-6
        for delta in perturbations
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_next_symbol_probabilities_sum_to_one():
    symbols = np.array([[END_SYMBOL] * 7, [5] * 7, range(7)])
    log_probs, _ = NETWORK.advance(
        NETWORK.weights(PARAMETERS), symbols, np.zeros((3, 7))
    )
    assert np.exp(log_probs[-1]).sum() == pytest.approx(1)


def test_batched_log_likelihoods_match_unbatched():
    rng = np.random.default_rng(3)
    texts = [
        [*rng.integers(1, 7, size), END_SYMBOL]
        for size in [5000, 0, *rng.integers(0, 30, 700)]
    ]
    weights = NETWORK.weights(PARAMETERS)
    initial_state = np.zeros((3, 1))
    unbatched = [
        NETWORK.advance(weights, np.array([[END_SYMBOL, *text]]).T, initial_state)[
            0
        ].sum()
        for text in texts
    ]
    text_offsets = offsets([len(text) for text in texts])
    batched = NETWORK.log_likelihoods(PARAMETERS, np.concatenate(texts), text_offsets)
    assert batched == pytest.approx(unbatched)


def test_word_order_is_learned_and_counts_are_exact(spark, both_routes):
    rng = random.Random(4)

    def make_sequential_tokens():
        start = rng.randrange(60)
        return [f"N{(start + step) % 60}" for step in range(200)]

    ordered_tokens = make_sequential_tokens()
    held_out_texts = (
        " ".join(ordered_tokens),
        " ".join(rng.sample(ordered_tokens, 200)),
        "unseen " * 20_000,
    )
    rows, texts_by_id = with_edge_case_rows(
        [*held_out_texts, *(" ".join(make_sequential_tokens()) for _ in range(200))]
    )
    held_out_ids = list(texts_by_id)[:3]
    actual = collect_by_doc_id(
        score_documents(
            make_documents_df(spark, rows), ~F.col("doc_id").isin(held_out_ids)
        )
    )
    assert_counts(actual, texts_by_id, texts_by_id.keys() - held_out_ids)
    ordered_row, shuffled_row, _ = (actual[doc_id] for doc_id in held_out_ids)
    assert (
        ordered_row.score > ordered_row.base_score / 2
        and shuffled_row.score < shuffled_row.base_score
    )


def test_handles_empty_training_set_and_empty_input(spark):
    texts = {1: "a b", 2: None}
    assert_counts(
        collect_by_doc_id(
            score_documents(make_documents_df(spark, texts.items()), F.lit(None))
        ),
        texts,
        (),
    )
    assert score_documents(make_documents_df(spark, []), F.lit(True)).collect() == []


def test_report_outperforms_unigram_baseline_on_held_out_documents(spark):
    texts = sample_texts()
    actual = collect_by_doc_id(reports.likelihoods(spark, sample_folder()))
    train_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 != 2}
    assert_counts(actual, texts, train_ids)
    held_out_rows = [row for row in actual.values() if row.held_out]
    assert {row.doc_id for row in held_out_rows} == texts.keys() - train_ids
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.9 * len(
        held_out_rows
    )
