"""Test each strategy for joining findings to documents, and Bloom filtering of unmatched documents."""

import pytest

from mapstead.llm.findings import IDS_PER_BLOCK, Findings, split_by_bloom_filter
from mapstead.settings import BROADCAST_BYTES, configured
from tests.support.tables import assert_rows_equal

# Broadcast limits that fit all findings, a well-sized Bloom filter, an undersized one, and no filter.
LIMITS = 1 << 20, 2_000, 200, 50


@pytest.mark.parametrize("limit", LIMITS)
def test_join_matches_dataframe_join_at_any_broadcast_limit(spark, limit):
    documents_df = spark.range(-500, 500).selectExpr(
        "id AS doc_id", "string(nullif(id, 3)) AS text"
    )
    findings_df = spark.range(-300, 600, 3).selectExpr(
        "id AS doc_id", "id * id AS found"
    )
    with configured(spark, {BROADCAST_BYTES.key: limit}):
        findings = Findings(findings_df)
        for how in "inner", "left", "left_anti":
            joined_df, expected_df = findings.join(
                documents_df, how
            ), documents_df.join(findings_df, "doc_id", how)
            assert joined_df.columns == expected_df.columns
            assert_rows_equal(joined_df, expected_df.collect())
        assert findings.join(documents_df.limit(0), "left").isEmpty()


def test_bloom_filter_has_low_false_positive_rate(spark):
    documents_df = spark.range(64_000).toDF("doc_id")
    ids_df = documents_df.where("doc_id % 10 = 0")
    candidates_df, unmatched_df = split_by_bloom_filter(
        documents_df, ids_df, 6_400 // IDS_PER_BLOCK
    )
    assert unmatched_df.where("doc_id % 10 = 0").isEmpty()
    assert 6_400 <= candidates_df.count() == 64_000 - unmatched_df.count() < 6_600
