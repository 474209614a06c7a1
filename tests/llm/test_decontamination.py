"""Test benchmark contamination detection against a brute-force n-gram lookup."""

import hashlib
import re
from collections import defaultdict

from mapstead.llm import reports
from mapstead.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    lower,
    random_words,
    sample_folder,
    sample_rows,
    sample_texts,
    with_edge_case_rows,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(texts_by_id, items, ngram_size):
    """Return (word count, matched word count, matched item IDs) for each document ID."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index, results = defaultdict(set), {}
    for item_id, tokens in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for start in range(max(len(tokens) - ngram_size + 1, 1)):
            ngram_index[tokens[start : start + ngram_size]].add(
                None if item_id is None else str(item_id)
            )
    for doc_id, text in texts_by_id.items():
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tokens[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results[doc_id] = len(tokens), len(matched_positions), matched_ids
    return results


def test_contamination_matches_brute_force_reference(spark, both_routes):
    items = [
        (n, " ".join(random_words(f"item{n}", size, 1)))
        for n, size in enumerate((4, 5, 6, 7, 30))
    ]
    items += [
        items[0],
        (4, "La, la-la la la la la"),
        (7, None),
        (8, "?!"),
        (None, "語 😀"),
    ]
    texts = [", ".join(random_words(seed, 40, 1)) for seed in range(60)]
    texts += ["la " * 50_000, "la la la", "la la la"]
    rows, texts_by_id = with_edge_case_rows(texts)
    actual = collect_by_doc_id(
        find_contamination(
            make_documents_df(spark, rows),
            spark.createDataFrame(items, ITEMS_SCHEMA),
            6,
        )
    )
    actual = {
        i: (r.n_words, r.n_hit, {m.item_id for m in r.matches})
        for i, r in actual.items()
    }
    assert actual == reference_contamination(texts_by_id, items, 6)


def test_finds_longest_matches_and_drops_contaminated_documents(spark):
    item_words = random_words(1, 30)
    texts = (
        ["a b", *item_words[3:15]],
        [*item_words[5:25], "c"],
        ["d", *item_words[5:25]],
        item_words[:9],
    )
    documents_df = make_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    benchmark_df = spark.createDataFrame([(7, " ".join(item_words))], ITEMS_SCHEMA)
    contamination_df = find_contamination(documents_df, benchmark_df)
    assert longest_matches(contamination_df).collect() == [("7", 20, 1, 0, 5)]
    clean_df = drop_contaminated(documents_df, benchmark_df, "host")
    assert clean_df.collect() == [(3, " ".join(item_words[:9]), "clash")]


def test_empty_tables(spark):
    benchmark_df = spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
    assert (
        find_contamination(make_documents_df(spark, []), benchmark_df).collect() == []
    )
    contamination_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), benchmark_df.limit(0)
    )
    assert contamination_df.collect() == [(1, 2, [], 0)]


def test_report_on_realistic_documents(spark):
    items = [(row["item_id"], row["text"]) for row in sample_rows("benchmark")]
    expected = {
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, (n_words, n_matched, item_ids) in reference_contamination(
            sample_texts(), items, 10
        ).items()
    }
    assert any(row[-1] for row in expected)
    assert {
        row[:6] for row in reports.contamination(spark, sample_folder()).collect()
    } == expected
