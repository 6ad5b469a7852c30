"""Check each job that has reference SQL against DuckDB on typical, edge-case and empty tables."""

import pytest

from tastemill.catalog import all_jobs
from tastemill.sql_texts import collect_sql_statements
from tests.support import assert_matches_sql, check_concurrently


@pytest.mark.parametrize("name", collect_sql_statements())
def test_job_matches_reference_sql(
    spark, small_dir, odd_dir, untrained_dir, empty_dir, name
):
    def check(data_dir):
        assert_matches_sql(all_jobs()[name](spark, data_dir), name, data_dir)

    check_concurrently(spark, check, [small_dir, odd_dir, untrained_dir, empty_dir])
