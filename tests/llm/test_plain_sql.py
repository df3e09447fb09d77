"""Test queries that can be fully expressed in SQL against their reference SQL in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from jobloom.llm import queries
from tests.support import SQL_STATEMENTS, assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.exact_top_k, queries.substring_dedup, queries.minhash_near_dedup]
)
def test_query_matches_reference_sql(spark, sample_folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
        result = connection.sql(SQL_STATEMENTS[query.__name__])
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(query(spark, sample_folder), expected)
