"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mapstead.functions.ragged import offsets
from mapstead.llm import reports
from mapstead.llm.near_duplicates import (
    _CandidateVerifier,
    cluster_similar_sets,
    find_near_duplicates,
)
from tests.llm.corpus import (
    make_documents_df,
    random_words,
    sample_folder,
    sample_texts,
    shingle_set,
    with_edge_case_rows,
)


def reference_component_labels(sets, threshold_pct):
    labels = {key: key for key in sets}
    for a, b in combinations(sets, 2):
        min_size, max_size = sorted((len(sets[a]), len(sets[b])))
        if (
            labels[a] != labels[b]
            and min_size
            and 100 * min_size >= threshold_pct * max_size
        ):
            overlap = len(sets[a] & sets[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                low, high = sorted((labels[a], labels[b]))
                labels = {
                    key: low if label == high else label
                    for key, label in labels.items()
                }
    return labels


def reference_groups(texts, threshold_pct):
    sets = {doc_id: set(map(hash, shingle_set(text))) for doc_id, text in texts.items()}
    return {
        (i, len(sets[i]), group_id, i == group_id)
        for i, group_id in reference_component_labels(sets, threshold_pct).items()
    }


def apply_random_edits(words, seed, num_edits):
    words = list(words)
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return words


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12))
def test_cluster_similar_sets_matches_reference(sets):
    elements = np.array([element for members in sets for element in sorted(members)])
    actual = cluster_similar_sets(
        elements, offsets([len(members) for members in sets]), Fraction(3, 5)
    )
    assert dict(enumerate(actual)) == reference_component_labels(
        dict(enumerate(sets)), 60
    )


def test_handles_threshold_pairs_transitive_chains_and_short_texts(spark):
    texts = []
    for seed in range(150):
        texts += [random_words(seed, 104), random_words(seed, 104)[: 88 + seed % 2]]
    texts += [
        random_words("chain", 300)[start : start + 104] for start in range(0, 190, 8)
    ]
    texts += [
        random_words("long", 100_000),
        apply_random_edits(random_words("long", 100_000), 1, 500),
    ]
    texts = [" ".join(text) for text in texts]
    texts += ["A b", "a\nB", "a b c", "É", "é", "la " * 9, "la " * 90]
    rows, texts_by_id = with_edge_case_rows(texts)
    assert set(
        find_near_duplicates(make_documents_df(spark, rows), 0.85).collect()
    ) == reference_groups(texts_by_id, 85)


def test_cluster_larger_than_block_preserves_all_matches(spark, tight_limits):
    base_words = random_words("centre", 150)
    cluster = [
        apply_random_edits(base_words, seed, 1 + seed % 3) for seed in range(150)
    ]
    # Each outlier is a near-duplicate of at most one cluster member.
    outliers = [
        apply_random_edits(cluster[3 * n + 2], 1000 + n, 3 + n % 2) for n in range(20)
    ]
    rows, texts_by_id = with_edge_case_rows(
        [" ".join(text) for text in cluster + outliers + [cluster[0]] * 50]
    )
    actual = find_near_duplicates(
        make_documents_df(spark, rows), block_shingles=4_000
    ).collect()
    assert set(actual) == reference_groups(texts_by_id, 80)


def test_templated_documents_avoid_all_pairs_comparison(spark, monkeypatch):
    compared_counts = []
    original_compare = _CandidateVerifier._compare

    def spy_compare(self, texts_df, *args):
        compared_counts.append(texts_df.count())
        return original_compare(self, texts_df, *args)

    monkeypatch.setattr(_CandidateVerifier, "_compare", spy_compare)
    # Two templated documents share 160 of 202 shingles, just below the threshold. The six shorter
    # ones share 160 of 200 with each other, exactly at the threshold.
    template = random_words("template", 164)
    suffixes = [[f"f{n}-{index}" for index in range(21 - (n < 6))] for n in range(600)]
    suffixes += [[*suffix, "again"] for suffix in suffixes[100:104]]
    rows, texts_by_id = with_edge_case_rows(
        [" ".join(template + suffix) for suffix in suffixes]
    )
    actual = find_near_duplicates(
        make_documents_df(spark, rows), block_shingles=6_000
    ).collect()
    assert set(actual) == reference_groups(texts_by_id, 80)
    assert sum(not row.kept for row in actual) == 5 + 4
    assert sum(compared_counts) < 5 * len(suffixes)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_report_matches_reference_on_sample_documents(spark):
    actual = reports.duplicate_groups(spark, sample_folder()).collect()
    assert set(actual) == reference_groups(sample_texts(), 85)
