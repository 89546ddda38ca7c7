"""Check corpus jobs that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from holdfast.llm import jobs, jobs_sql
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.repeated_lines, jobs_sql.REPEATED_LINES),
        (jobs.exact_duplicate_groups, jobs_sql.EXACT_DUPLICATE_GROUPS),
        (jobs.repeated_substrings, jobs_sql.REPEATED_SUBSTRINGS),
    ],
    ids=["lines", "texts", "substrings"],
)
def test_job_matches_reference_sql(spark, sample, job, sql):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
    result_df = job(spark, sample)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())
