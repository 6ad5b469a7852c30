"""Check that every corpus job with a SQL equivalent matches DuckDB on regular and edge-case tables."""

import pytest

from tastemill.llm import jobs
from tastemill.sql_texts import collect_sql_statements
from tests.llm import corpus
from tests.llm.test_url_filter import CASES
from tests.support import assert_equals_statement, check_concurrently

STATEMENTS = collect_sql_statements("tastemill.llm")


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory):
    documents = [
        (doc_id, text, None, "ab"[doc_id % 2], None)
        for doc_id, text in corpus.generate_edge_case_documents()
    ]
    tables = {
        "documents": documents,
        "pages": [(page_id, url, None) for page_id, url in enumerate(CASES)],
        "benchmark": [
            (1, None),
            (2, "LA"),
            (10, "la la"),
            (3, documents[20][1]),
            (4, documents[-1][1][:900]),
        ],
    }
    return corpus.write(tmp_path_factory.mktemp("odd-corpus"), tables)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, small_dir, odd_corpus_dir, name):
    def assert_matches_sql(data_dir):
        assert_equals_statement(
            getattr(jobs, name)(spark, data_dir),
            STATEMENTS[name],
            data_dir,
            corpus.SCHEMAS,
        )

    check_concurrently(spark, assert_matches_sql, [small_dir, odd_corpus_dir])
