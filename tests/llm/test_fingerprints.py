"""Test fingerprint similarity estimates against exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mapstead.llm.fingerprints import Fingerprinter
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, shingle_set


def estimate_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    pairs_df = spark.createDataFrame(pairs, "text string, fingerprint string")
    similarity = fingerprinter.similarity(
        fingerprinter.fingerprint("text"), fingerprinter.fingerprint("fingerprint")
    )
    return [row[0] for row in pairs_df.select(similarity).collect()]


@pytest.mark.parametrize("bits", [1, 4])
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, bits):
    pairs = [
        (
            " ".join(random_words(seed, size)),
            " ".join(random_words(seed, size + shift)[shift:]),
        )
        for size, shift in ((12, 3), (100, 30), (1500, 700))
        for seed in range(200)
    ]
    expected = [
        len(a & b) / len(a | b) for a, b in (map(shingle_set, pair) for pair in pairs)
    ]
    errors = np.subtract(
        estimate_similarities(spark, pairs, Fingerprinter(bits=bits)), expected
    ).reshape(3, -1)
    assert np.abs(errors.mean(axis=1)).max() < 0.015
    assert errors.std(axis=1).max() < (0.07 if bits == 1 else 0.045)


def test_distinct_single_shingle_texts_have_low_similarity(spark):
    assert (
        max(estimate_similarities(spark, [(f"a{n}", f"b{n}") for n in range(200)]))
        < 0.1
    )


def test_equal_texts_match_for_edge_cases_and_long_inputs(spark):
    long_text = " ".join(random_words(1, 200_000))
    equal_pairs = [
        (text, text) for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text]
    ]
    equal_pairs += [(None, ""), ("A  b", "a\nB")]
    assert set(estimate_similarities(spark, equal_pairs)) == {1}
    assert (
        max(estimate_similarities(spark, [(None, "x"), (long_text, long_text[:1000])]))
        < 0.1
    )
    assert estimate_similarities(spark, []) == []


def test_fingerprint_size_and_invalid_inputs(spark):
    fingerprinter = Fingerprinter(bins=64, bits=2)
    fingerprint = fingerprinter.fingerprint(F.lit("a b"))
    similarities = (
        fingerprinter.similarity(fingerprint, F.lit(invalid).cast("binary"))
        for invalid in (None, b"short")
    )
    assert spark.range(1).select(F.length(fingerprint), *similarities).first() == (
        16,
        None,
        None,
    )
    with pytest.raises(ValueError):
        Fingerprinter(bits=3)
