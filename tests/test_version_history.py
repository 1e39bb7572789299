"""Versions of stored orders; all orders and amendments are made up for the tests."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from compare import as_bag
from paylake.operators.amendments import apply_transaction_amendments
from paylake.plans import version_history
from paylake.plans.tables import TXN_COLUMNS, TXN_SCHEMA

TS = dt.datetime(2026, 4, 1, 12)


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 5, day)


@pytest.fixture()
def store(spark):
    return spark.createDataFrame([(n, 7, Decimal("5.00"), TS, status) for n, status in ((1, "ok"), (2, None), (3, "ok"))], TXN_SCHEMA)


def amendments(spark, *rows):
    """Rows as ``(order_id, new_amount, new_status, day of May)``."""
    made = [(n, order, amount and Decimal(amount), status, at(day), None) for n, (order, amount, status, day) in enumerate(rows)]
    return spark.createDataFrame(made, "amendment_id long, order_id long, new_amount decimal(12,2), new_status string, requested_at timestamp_ntz, reason string")


CHANGES = (
    (1, "6", None, 3), (1, None, "sent", 3),  # one change
    (1, "6", "sent", 4),  # alters nothing
    (1, "9", None, 5), (1, "6", None, 5),  # back to the same value at the same time
    (1, "5", "ok", 6),  # back to the first values
    (1, "-1", "bad", 7), (1, None, "x" * 21, 7),  # refused
    (2, None, "", 2), (9, "1", None, 1),  # not stored
)


def versions(df, order):
    rows = sorted((r for r in df.collect() if r.order_id == order), key=lambda r: r.version)
    assert [r.version for r in rows] == list(range(1, len(rows) + 1)) and all((r.user_id, r.ts) == (7, TS) for r in rows)
    return [(str(r.amount), r.status, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows]


def test_versions(spark, store):
    found = version_history.transaction_versions(store, amendments(spark, *CHANGES))
    assert versions(found, 1) == [("5.00", "ok", None, 3), ("6.00", "sent", 3, 6), ("5.00", "ok", 6, None)]
    assert versions(found, 2) == [("5.00", None, None, 2), ("5.00", "", 2, None)]
    assert versions(found, 3) == [("5.00", "ok", None, None)]
    assert versions(found, 9) == []


def test_past_states(spark, store, scratch_dir):
    """At any moment the history gives the table with the amendments up to then."""
    name, changes = "versions_" + uuid.uuid4().hex[:8], amendments(spark, *CHANGES)
    for _ in range(2):  # recording again adds nothing
        version_history.record_versions(spark, name, store, changes, scratch_dir)
        assert spark.table(name).count() == 6
    for day in range(1, 8):
        until = apply_transaction_amendments(store, changes.filter(changes.requested_at <= at(day))).select(*TXN_COLUMNS)
        assert as_bag(version_history.as_of(spark.table(name), at(day)).collect()) == as_bag(until.collect()), day
    assert as_bag(version_history.as_of(spark.table(name)).collect()) == as_bag(until.collect())


def test_a_late_amendment_takes_its_place(spark, store, scratch_dir):
    name, known = "versions_" + uuid.uuid4().hex[:8], ((3, "6", None, 5),)
    version_history.record_versions(spark, name, store, amendments(spark, *known), scratch_dir)
    version_history.record_versions(spark, name, store, amendments(spark, *known, (3, None, "sent", 2)), scratch_dir)
    assert versions(spark.table(name), 3) == [("5.00", "ok", None, 2), ("5.00", "sent", 2, 5), ("6.00", "sent", 5, None)]


def test_most_orders_stay_where_they_are(spark, sf_tiny):
    """Orders without amendments aren't shuffled."""
    store = spark.read.parquet(f"{sf_tiny}/txn_store.parquet")
    found = version_history.transaction_versions(store, spark.read.parquet(f"{sf_tiny}/txn_amendments.parquet"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan and "SortMergeJoin" not in plan
