"""Tests that queries expressible in SQL match their reference statements run in DuckDB."""

import duckdb
import pytest

from parcelhouse.llm import queries
from tests.support import SQL_STATEMENTS, assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.document_near_duplicates, queries.document_backoff_scores]
)
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample.path}/documents.parquet").create_view("documents")
        expected = conn.sql(SQL_STATEMENTS[query.__name__]).to_arrow_table().to_pylist()
    assert_same_rows(query(spark, sample.path), expected)
