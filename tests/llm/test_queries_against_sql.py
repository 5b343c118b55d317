"""Check corpus queries that have a plain SQL equivalent against DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from acopio.llm import queries
from acopio.plain_sql import load_plain_sql
from tests.support import assert_same_rows

QUERIES_BY_SQL_NAME = {
    "exact_dedup": queries.exact_dedup,
    "line_dedup": queries.line_dedup,
    "shard_places": queries.balanced_shards,
}


@pytest.mark.parametrize("name", QUERIES_BY_SQL_NAME)
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.sql(load_plain_sql(name))
        actual = QUERIES_BY_SQL_NAME[name](spark, data_dir).select(*expected.columns)
        assert_same_rows(actual, expected.fetchall())
