"""Each query that ships a SQL statement of its result gives the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from compare import as_bag, diff, duckdb_rows
from paylake.operators import sql_statements
from paylake.plans import catalog

TABLES = ["txn_store", "txn_landing", "txn_amendments", "request_log_lines", "file_listing", "batch_manifest"]
ORDERED = {"daily_transaction_summary", "daily_anomaly_detection", "top_users_by_amount", "refresh_daily_summary_after_load"}


@pytest.mark.parametrize("name", sorted(sql_statements()))
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_query_matches_its_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    sql = sql_statements()[name]
    expected = duckdb_rows(base, sql, TABLES)
    df = getattr(catalog, name)(spark, base)
    actual = df.collect()
    assert as_bag(expected) == as_bag(actual), diff(expected, actual)
    if name in ORDERED:
        keys = [tuple(r)[:2] for r in actual]
        assert keys == [tuple(r)[:2] for r in expected]
