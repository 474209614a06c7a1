"""Test each corpus pipeline stage on sample documents with injected test cases."""

from pyspark.sql import functions as F

import corpus_pipeline
from mapstead.workspace import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    sample_folder,
    sample_rows,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(spark):
    sample = sample_rows("documents")[:300]
    # Reverse the word order to get English-like text that does not duplicate the sample.
    english_words = " ".join(
        dict.fromkeys(row["text"] for row in sample if row["lang"] == "en")
    ).split()
    english_words = [word for word in reversed(english_words) if word.isalpha()]
    clean_text, duplicate_text, contaminated_text, pii_text = (
        " ".join(english_words[n * 300 : n * 300 + 300]) for n in range(4)
    )
    injected_texts = {
        -1: clean_text,
        -2: None,
        -3: "12 34 !",
        -4: duplicate_text + " and",
        -5: duplicate_text,
        -6: f"{contaminated_text} {sample_rows('benchmark')[0]['text']}",
        # The email address is fictitious.
        -7: f"{pii_text} nobody@example.org",
        -8: " ".join(english_words[1200:]) * 5,
    }
    rows = [tuple(row.values()) for row in sample]
    rows += [
        (i, text, None, None, None)
        for i, text in [*injected_texts.items(), (-1, clean_text), (None, clean_text)]
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    expected_dtypes = docs_df.dtypes
    expected_ids = set(injected_texts)

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ({-2, -3}, {-4}, {-6}, set())
    ):
        docs_df = materialize(
            stage(
                spark,
                docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit(0))),
                sample_folder(),
            )
        )
        rows_by_id, expected_ids = (
            collect_by_doc_id(docs_df),
            expected_ids - dropped_ids,
        )
        assert docs_df.dtypes == expected_dtypes
        assert {doc_id for doc_id in rows_by_id if doc_id < 0} == expected_ids
    assert len(rows_by_id) > 250
    assert rows_by_id[-1] == (-1, clean_text, None, None, None)
    assert (rows_by_id[-7].text, rows_by_id[-7].n_chars) == (
        f"{pii_text} [EMAIL]",
        len(pii_text) + 8,
    )
    packed_rows = corpus_pipeline.pack_sequences(
        spark, docs_df, sample_folder()
    ).collect()
    assert {row.doc_id for row in packed_rows} == rows_by_id.keys()


def test_empty_input_returns_no_sequences(spark, tmp_path):
    for name, schema in ("documents", DOCUMENTS_SCHEMA), (
        "benchmark",
        "item_id long, text string",
    ):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
