"""Approximate reports against exact answers computed in plain Python.

Quantiles must be values of their group whose rank lies close to the target
rank; distinct-count estimates must lie within 5% of the exact count and be
exact for small groups. Groups and request counts must be exact.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute_logs
from paylake.operators import logs as L
from paylake.operators import transactions as T
from paylake.plans.tables import TXN_SCHEMA


def rank_ok(values, q, got, slack):
    """``got`` is a value of the group with a rank within ``slack`` of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


def estimate_ok(exact, got):
    if exact <= 10:
        return got == exact
    return abs(got - exact) <= 0.05 * exact


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def log_groups(folder):
    t = pq.read_table(f"{folder}/request_log_lines.parquet").to_pylist()
    return brute_logs.records([(r["file_name"], r["line_no"], r["line"]) for r in t])


def test_latency_percentiles(spark, folder):
    groups = defaultdict(list)
    for r in log_groups(folder):
        if r["response_time_ms"] is not None and r["timestamp"] is not None:
            groups[(r["timestamp"].date(), r["endpoint"])].append(r["response_time_ms"])
    lines = spark.read.parquet(f"{folder}/request_log_lines.parquet")
    got = {(r.day, r.endpoint): r for r in L.approx_endpoint_latency_percentiles(L.log_records(lines)).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        row = got[key]
        assert row.requests == len(values)
        slack = max(1, 0.01 * len(values))
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            assert rank_ok(values, q, v, slack), (key, q, v)


def test_distinct_clients(spark, folder):
    groups = defaultdict(set)
    for r in log_groups(folder):
        if r["client"] is not None and r["timestamp"] is not None:
            groups[(r["timestamp"].date(), r["endpoint"])].add(r["client"])
    lines = spark.read.parquet(f"{folder}/request_log_lines.parquet")
    got = {(r.day, r.endpoint): r.approx_clients for r in L.approx_distinct_clients_per_endpoint(L.log_records(lines)).collect()}
    assert set(got) == set(groups)
    for key, clients in groups.items():
        assert estimate_ok(len(clients), got[key]), (key, len(clients), got[key])


def txn_groups(folder):
    groups = defaultdict(list)
    for r in pq.read_table(f"{folder}/txn_store.parquet").to_pylist():
        day = r["ts"].date() if r["ts"] is not None else None
        groups[(day, r["status"])].append(r)
    return groups


def test_amount_quantiles(spark, folder):
    groups = txn_groups(folder)
    txn = spark.read.parquet(f"{folder}/txn_store.parquet")
    got = {(r.transaction_date, r.status): r for r in T.approx_amount_quantiles_daily(txn).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        amounts = [r["amount"] for r in rows]
        slack = max(1, math.ceil(0.01 * len(amounts)))
        assert rank_ok(amounts, 0.5, got[key].p50_amount, slack), key
        assert rank_ok(amounts, 0.95, got[key].p95_amount, slack), key


def test_unique_users(spark, folder):
    groups = txn_groups(folder)
    txn = spark.read.parquet(f"{folder}/txn_store.parquet")
    got = {(r.transaction_date, r.status): r.approx_users for r in T.approx_unique_users_daily(txn).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        exact = len({r["user_id"] for r in rows})
        assert estimate_ok(exact, got[key]), (key, exact, got[key])


def test_large_groups_stay_within_bounds(spark):
    # Made-up transactions: one day with 20,000 users and skewed amounts, one with 7 users.
    rng = random.Random(11)
    day = dt.datetime(2026, 5, 1, 12, 0, 0)
    rows = [
        (i, rng.randrange(20_000) if i >= 20_000 else i, Decimal(rng.choice([1, 5, 5, 5, 20, 999]) * 100) / 100, day, "completed")
        for i in range(60_000)
    ]
    rows += [(100_000 + i, i % 7, Decimal("10.00"), day + dt.timedelta(days=1), "completed") for i in range(50)]
    txn = spark.createDataFrame(rows, TXN_SCHEMA)
    users = {(r.transaction_date, r.status): r.approx_users for r in T.approx_unique_users_daily(txn).collect()}
    assert estimate_ok(20_000, users[(day.date(), "completed")])
    assert users[((day + dt.timedelta(days=1)).date(), "completed")] == 7
    q = {(r.transaction_date, r.status): r for r in T.approx_amount_quantiles_daily(txn).collect()}
    amounts = [r[2] for r in rows if r[3] == day]
    assert rank_ok(amounts, 0.5, q[(day.date(), "completed")].p50_amount, math.ceil(0.01 * len(amounts)))
    assert rank_ok(amounts, 0.95, q[(day.date(), "completed")].p95_amount, math.ceil(0.01 * len(amounts)))
