"""The named transactions table: whole changes, loads without a shuffle of the store, summaries of touched days."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import as_bag
from paylake.operators.amendments import apply_transaction_amendments
from paylake.operators.transactions import daily_transaction_summary
from paylake.plans import catalog, tables, transaction_table


@pytest.fixture()
def name():
    return "orders_" + uuid.uuid4().hex[:8]


def rows(spark, *orders):
    """Orders made up for the tests as ``(order_id, day of April or None, status)``."""
    made = [(order, order % 5, Decimal("3.00"), day and dt.datetime(2026, 4, day, 12), status) for order, day, status in orders]
    return spark.createDataFrame(made, tables.TXN_SCHEMA)


def ids(spark, name):
    return sorted(r.order_id for r in spark.table(name).collect())


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def changes(spark, *wanted):
    made = [(n, order, None, status, dt.datetime(2026, 5, 1), None) for n, (order, status) in enumerate(wanted)]
    return spark.createDataFrame(made, "amendment_id long, order_id long, new_amount decimal(12,2), new_status string, requested_at timestamp_ntz, reason string")


@pytest.mark.parametrize("buckets", [0, 8])
def test_a_load_adds_each_order_once(spark, scratch_dir, name, buckets):
    transaction_table.create(spark, name, rows(spark, (1, 1, "ok"), (2, None, None)), scratch_dir, buckets)
    batch = rows(spark, (2, 3, "late"), (3, 3, "ok"), (4, None, ""))
    assert transaction_table.insert_absent(spark, name, batch).count() == 2
    assert transaction_table.insert_absent(spark, name, batch).count() == 0
    stored = {r.order_id: (r.transaction_date, r.status) for r in spark.table(name).collect()}
    assert stored == {1: (dt.date(2026, 4, 1), "ok"), 2: (None, None), 3: (dt.date(2026, 4, 3), "ok"), 4: (None, "")}


def test_stored_orders_are_not_shuffled_to_find_new_ones(spark, scratch_dir, name, monkeypatch):
    transaction_table.create(spark, name, rows(spark, *((i, 1 + i % 9, "ok") for i in range(500))), scratch_dir, buckets=8)
    seen = []
    monkeypatch.setattr(transaction_table, "cut_lineage", lambda df: seen.append(plan(df)) or df)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a batch of any size
    try:
        transaction_table.insert_absent(spark, name, rows(spark, *((i, 1, "ok") for i in range(400, 900))))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in seen[0] and seen[0].count("Exchange") == 1
    assert len(ids(spark, name)) == 900


def test_readers_see_the_table_before_or_after_a_change(spark, scratch_dir, name, monkeypatch):
    transaction_table.create(spark, name, rows(spark, (1, 1, "ok"), (2, 2, "ok")), scratch_dir)
    reader, wanted = spark.table(name), changes(spark, (1, "refunded"), (2, "x" * 21), (9, "unknown order"))
    with monkeypatch.context() as stop, pytest.raises(TypeError):
        stop.setattr(type(spark), "sql", None)  # stops before the name changes
        transaction_table.create(spark, name, rows(spark, (7, 7, "half done")), scratch_dir)
    for _ in range(2):
        transaction_table.apply_amendments(spark, name, wanted, scratch_dir + "/rejects")
        assert {r.order_id: r.status for r in spark.table(name).collect()} == {1: "refunded", 2: "ok"}
    assert {r.status for r in reader.collect()} == {"ok"}
    assert [(r.order_id, r.rule) for r in spark.read.parquet(scratch_dir + "/rejects").collect()] == [(2, "long_status")]


def test_amendments_of_given_orders(spark, scratch_dir, name, sf_tiny):
    store, wanted = (spark.read.parquet(f"{sf_tiny}/{table}.parquet") for table in ("txn_store", "txn_amendments"))
    transaction_table.create(spark, name, store, scratch_dir)
    transaction_table.apply_amendments(spark, name, wanted, scratch_dir + "/rejects")
    assert as_bag(spark.table(name).drop("transaction_date").collect()) == as_bag(apply_transaction_amendments(store, wanted).collect())


def test_a_summary_refresh_reads_and_writes_only_touched_days(spark, scratch_dir, name, sf_tiny):
    transaction_table.create(spark, name, spark.read.parquet(f"{sf_tiny}/txn_store.parquet"), scratch_dir)
    summary = scratch_dir + "/summary"
    transaction_table.refresh_summary(spark, name, summary, rows(spark))
    files = {path: os.stat(path).st_mtime_ns for path in Path(summary).rglob("*.parquet")}
    new = transaction_table.insert_absent(spark, name, rows(spark, *((10**12 + i, 2, "new") for i in range(3)), (10**13, None, None)))
    for _ in range(2):
        transaction_table.refresh_summary(spark, name, summary, new)
    full = daily_transaction_summary(spark.table(name))
    assert as_bag(spark.read.parquet(summary).select(full.columns).collect()) == as_bag(full.collect())
    left = {path for path, written in files.items() if path.exists() and os.stat(path).st_mtime_ns == written}
    assert {path.parent.name for path in set(files) - left} == {"transaction_date=2026-04-02", "transaction_date=__HIVE_DEFAULT_PARTITION__"}


def test_only_files_of_the_wanted_days_are_read(spark, scratch_dir, name):
    transaction_table.create(spark, name, rows(spark, (1, 1, "a"), (2, 2, "b"), (3, None, "c")), scratch_dir)
    for days, found in (([dt.date(2026, 4, 2)], {2}), ([None], {3}), ([None, dt.date(2026, 4, 1)], {1, 3}), ([], set())):
        some = transaction_table.on_days(spark.table(name), days)
        assert {r.order_id for r in some.collect()} == found
        assert len(some.inputFiles()) == len(found)


def test_an_empty_table_takes_rows(spark, scratch_dir, name):
    transaction_table.create(spark, name, rows(spark), scratch_dir)
    transaction_table.insert_absent(spark, name, rows(spark, (5, 5, "ok")))
    assert ids(spark, name) == [5]


def test_date_ranges_reuse_the_stored_layout(spark, sf_tiny, monkeypatch):
    store = spark.read.parquet(f"{sf_tiny}/txn_store.parquet")
    first = catalog.transactions_in_date_range(spark, sf_tiny)
    monkeypatch.setattr(transaction_table, "create", None)
    for start, end in (("2026-04-01", "2026-04-07"), ("2026-03-02", "2026-03-02")):
        ranged = catalog.transactions_in_date_range(spark, sf_tiny, start, end)
        assert as_bag(ranged.collect()) == as_bag(store.filter(F.to_date("ts").between(start, end)).collect())
        assert len(ranged.inputFiles()) <= 7
    assert first.count() > 0
