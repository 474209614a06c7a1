"""Test reports that have a SQL equivalent against that query's results in DuckDB."""

import duckdb
import pytest

from mapstead.llm import reports
from tests.llm.corpus import sample_folder

SQL_BY_REPORT = {
    reports.url_verdicts: reports.URL_VERDICTS_SQL,
    reports.duplicate_groups: reports.DUPLICATE_GROUPS_SQL,
    reports.repeated_words: reports.REPEATED_WORDS_SQL,
    reports.contamination: reports.CONTAMINATION_SQL,
}


@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_report_matches_reference_sql(spark, report):
    folder = sample_folder("sf0.001")
    with duckdb.connect() as connection:
        for table in "documents", "pages", "benchmark":
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = connection.sql(SQL_BY_REPORT[report]).fetchall()
    assert sorted(report(spark, folder).collect()) == sorted(expected)
