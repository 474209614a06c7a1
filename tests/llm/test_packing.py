"""Test sequence packing with a tokenizer round trip, and its bounds against exhaustive search."""

import random
import zlib
from functools import cache
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mapstead.llm import reports
from mapstead.llm.packing import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack,
    assemble_sequences,
)
from mapstead.llm.tokens import token_pieces, resolve_tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    random_words,
    sample_folder,
    sample_texts,
    with_edge_case_rows,
)

PIECES_SCHEMA = "doc_id long, piece int, length long, gap string"


def reference_pieces(texts, tokenizer_path, capacity, end_id):
    """Yield (doc_id, piece, start, length, token IDs as bytes) for every piece."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for piece, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -capacity)[::-1]])
        ):
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def count_sequences(packed_rows, capacity):
    """Count the sequences, asserting that each is contiguous and within capacity."""
    packed_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    for _, rows in groupby(packed_rows, lambda row: row.sequence_id):
        sequence_length = 0
        for row in rows:
            assert row.offset == sequence_length
            sequence_length += row.length
        assert sequence_length <= capacity
    return len({row.sequence_id for row in packed_rows})


@cache
def fewest_bins(lengths, capacity, rooms=()):
    if not lengths:
        return len(rooms)
    candidates = [
        (*rooms[:i], free_space - lengths[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, capacity))
    ]
    return min(
        fewest_bins(lengths[1:], capacity, tuple(sorted(c)))
        for c in candidates
        if min(c) >= 0
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=8), st.integers(24, 25))
def test_optimum_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins, offsets = best_fit_decreasing(np.array(lengths), capacity)
    assert max(offsets + lengths) <= capacity
    optimum = fewest_bins(tuple(lengths), capacity)
    assert (
        bin_count_lower_bound(np.array(lengths), capacity) <= optimum <= max(bins) + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([34] * 10), 100) == 5
    assert bin_count_lower_bound(np.array([98] * 10 + [3]), 100) == 11


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packed_sequences_preserve_token_ids(spark, name):
    parts = " ", "  ", "\n", "\xa0", "\u3000", "\x85"
    parts += "'s", "'", "é", "語", "😀", "a", "7", ".", ",", "<|endoftext|>"
    texts = [
        "".join(random.Random(seed).choices(parts, k=seed + 2)) for seed in range(150)
    ]
    rows, texts_by_id = with_edge_case_rows([*texts, " ".join(random_words(1, 20_000))])
    packed_df = pack(
        token_pieces(
            make_documents_df(spark, rows), resolve_tokenizer_path(name), 32, 2
        ),
        32,
    )
    packed_rows = packed_df.collect()
    count_sequences(packed_rows, 32)
    assert sorted(row[:5] for row in packed_rows) == sorted(
        reference_pieces(texts_by_id, resolve_tokenizer_path(name), 32, 2)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_repacking_across_partitions_reduces_sequence_count(spark):
    rng = random.Random(1)
    pieces_df = spark.createDataFrame(
        [(n, 0, rng.randint(20, 50), "x") for n in range(1200)], PIECES_SCHEMA
    )
    baseline, repacked = (
        pack(pieces_df, 100, rounds, pieces_per_partition=75).collect()
        for rounds in (0, 3)
    )
    assert sorted(row[:3] for row in baseline) == sorted(row[:3] for row in repacked)
    assert any(row.gap for row in baseline)
    assert count_sequences(repacked, 100) < count_sequences(baseline, 100)


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert reports.packing_plan(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="1 to 10"):
        pack(
            spark.createDataFrame(
                [(1, 0, 11, None), (2, 0, None, None)], PIECES_SCHEMA
            ),
            10,
        )


def test_report_matches_reference_on_sample_documents(spark):
    packed_rows = reports.packed_pieces(spark, sample_folder()).collect()
    expected = reference_pieces(sample_texts(), resolve_tokenizer_path(), 1024, 2)
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    assert (
        count_sequences(packed_rows, 1024)
        <= 1.01 * sum(row.length for row in packed_rows) / 1024
    )
