"""Test repeated-byte and repeated-word removal against brute-force sliding windows."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mapstead.llm import reports
from mapstead.llm.repeated_bytes import remove_repeated_bytes
from mapstead.llm.repeated_words import DIFFERENCE_COVERS, remove_repeated_words
from mapstead.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    random_words,
    sample_folder,
    sample_texts,
    with_edge_case_rows,
    split_words,
)


def coverage_mask(size, starts, width):
    mask = np.zeros(size, bool)
    for start in starts:
        mask[start : start + width] = True
    return mask


def mask_to_spans(mask):
    runs = (
        list(run)
        for is_masked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    )
    return [(run[0], run[-1] + 1) for run in runs]


def reference_repeated_bytes(texts, min_length):
    """Return (byte count, removed spans, remaining bytes) for each document ID."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_hashes = {
        i: [
            hash(data[start : start + min_length])
            for start in range(len(data) - min_length + 1)
        ]
        for i, data in encoded.items()
    }
    counts = Counter(h for hashes in window_hashes.values() for h in hashes)
    result = {}
    for doc_id, hashes in window_hashes.items():
        mask = coverage_mask(
            len(encoded[doc_id]),
            (start for start, h in enumerate(hashes) if counts[h] > 1),
            min_length,
        )
        remaining = np.frombuffer(encoded[doc_id], np.uint8)[~mask]
        result[doc_id] = len(mask), mask_to_spans(mask), remaining.tobytes()
    return result


def reference_repeated_words(texts, window_size):
    """Return (word count, removed word count, remaining text) for each document ID."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, repeat_starts = split_words(texts[doc_id]), []
        for start in range(len(words) - window_size + 1):
            if (ngram := " ".join(words[start : start + window_size])) in seen:
                repeat_starts.append(start)
            seen.add(ngram)
        remaining = [
            word
            for word, is_masked in zip(
                words, coverage_mask(len(words), repeat_starts, window_size)
            )
            if not is_masked
        ]
        result[doc_id] = len(words), len(words) - len(remaining), " ".join(remaining)
    return result


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([1, 1, 1, 2, 2, 2**30]), max_size=60))
def test_suffix_array_matches_sorted_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def assert_repeated_bytes(spark, texts, min_length, **options):
    rows, texts_by_id = with_edge_case_rows(texts)
    actual = collect_by_doc_id(
        remove_repeated_bytes(make_documents_df(spark, rows), min_length, **options)
    )
    actual = {
        i: (r.n_bytes, [tuple(span) for span in r.spans], bytes(r.kept))
        for i, r in actual.items()
    }
    assert actual == reference_repeated_bytes(texts_by_id, min_length)


def test_repeated_bytes_handles_threshold_overlaps_and_document_boundaries(spark):
    def make_text(seed, size):
        return "".join(random.Random(seed).choices("abcdefgh ", k=size))

    texts = [
        f"<{make_text(1, 200)}>",
        f"[{make_text(1, 200)}]",
        f"<{make_text(2, 199)}>",
        f"[{make_text(2, 199)}]",
    ]
    texts += [
        make_text(3, 150),
        make_text(4, 150),
        make_text(3, 150) + make_text(4, 150),
        make_text(5, 199),
        make_text(5, 199),
    ]
    texts += [
        "y" * 200,
        "z" * 201,
        "uv" * 101,
        make_text(6, 70) * 4,
        "é" + make_text(7, 199),
        "©" + make_text(7, 199),
    ]
    texts += [
        make_text(8, 300)[:220],
        make_text(8, 300)[60:],
        make_text(8, 300),
        make_text(9, 700_000) + make_text(9, 300),
    ]
    assert_repeated_bytes(spark, [*texts, "q" * 40_000], 200)


def test_repeated_bytes_handles_frequent_phrase_overflowing_shard(spark, tight_limits):
    rng = random.Random(1)

    def make_noise(size):
        return "".join(rng.choices("abc", k=size))

    texts = [f"{make_noise(9)}a common line{make_noise(9)}" for _ in range(40)]
    texts += ["r" * n for n in range(10, 40)]
    assert_repeated_bytes(
        spark, texts + ["an exact copy of a text"] * 30, 16, shard_bytes=50
    )


def assert_repeated_words(spark, texts, window_size):
    rows, texts_by_id = with_edge_case_rows(texts)
    actual = collect_by_doc_id(
        remove_repeated_words(make_documents_df(spark, rows), window_size)
    )
    actual = {
        doc_id: (row.n_words, row.n_removed, row.text) for doc_id, row in actual.items()
    }
    assert actual == reference_repeated_words(texts_by_id, window_size)


def test_repeated_words_detects_duplicates_at_every_alignment(spark):
    texts = []
    for pair in range(2 * 13 * 13):
        passage = random_words(pair, 19 + pair % 2)
        for copy, offset in enumerate(divmod(pair // 2, 13)):
            texts.append(
                " ".join(
                    [f"a{pair}-{copy}"] * offset + passage + [f"z{copy}"] * (pair % 3)
                )
            )
    long_doc = random_words("long", 120_000)
    texts += [
        "la " * 21,
        "\t".join(long_doc + long_doc[:25]),
        " ".join(long_doc[500:540]).upper(),
    ]
    assert_repeated_words(spark, texts, 20)


def test_repeated_words_handles_many_duplicates_and_random_repeats(spark, tight_limits):
    texts = [" ".join(random_words(seed, 30, vocabulary=1)) for seed in range(30)]
    assert_repeated_words(spark, texts + [" ".join(random_words("copy", 12))] * 30, 6)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []
    assert remove_repeated_words(make_documents_df(spark, [])).collect() == []


def test_reports_match_reference_on_sample_documents(spark):
    def sha256_hex(data):
        return hashlib.sha256(data).hexdigest()

    assert set(reports.repeated_bytes(spark, sample_folder()).collect()) == {
        (doc_id, n_bytes, n_bytes - len(remaining), len(spans), sha256_hex(remaining))
        for doc_id, (n_bytes, spans, remaining) in reference_repeated_bytes(
            sample_texts(), 200
        ).items()
    }
    assert set(reports.repeated_words(spark, sample_folder()).collect()) == {
        (doc_id, n_words, n_removed, sha256_hex(remaining.encode()))
        for doc_id, (n_words, n_removed, remaining) in reference_repeated_words(
            sample_texts(), 20
        ).items()
    }
