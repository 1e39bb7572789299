"""Reports on files, landed lines, amendments and users, worked out by hand on made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from paylake.operators import amendments, ingest, landing, transactions
from paylake.plans.tables import TXN_SCHEMA

D = Decimal


def at(day, hour=12, minute=0):
    return dt.datetime(2026, 4, day, hour, minute)


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def files(spark):
    manifest = [
        (1, "a.csv", "transactions", at(1, 0), 1), (2, "a.csv", "transactions", at(2, 0), 2), (3, "A.csv", "transactions", at(1, 23), 1),
        (4, "empty", "request_logs", at(1), 0), (5, "log", "request_logs", at(1), 0), (6, "short.csv", "transactions", at(1), 1),
    ]
    listing = [("a.csv", 1024, at(1)), ("empty", 0, at(1)), ("log", 1, at(1)), ("short.csv", 1023, at(1)), ("a.csv.tmp", 5, at(3))]
    return (
        spark.createDataFrame(manifest, "batch_id long, path string, kind string, expected_at timestamp_ntz, min_size_kb int"),
        spark.createDataFrame(listing, "path string, size_bytes long, modified_at timestamp_ntz"),
    )


def test_files_that_arrived(files):
    assert {(r.batch_id, r.size_bytes, r.verdict) for r in ingest.audit_input_files(*files).collect()} == {
        (1, 1024, "ok"), (2, 1024, "too_small"), (3, None, "missing_or_empty"), (4, 0, "missing_or_empty"), (5, 1, "ok"), (6, 1023, "too_small"),
    }
    assert rows(ingest.unexpected_files(*files)) == {("a.csv.tmp", 5, at(3))}
    first, second = at(1).date(), at(2).date()
    assert rows(ingest.daily_file_arrival_report(*files)) == {
        (first, "transactions", 3, 1, 1, 1), (second, "transactions", 1, 0, 1, 0), (first, "request_logs", 2, 1, 0, 1),
    }


def test_orders_sent_on_several_lines(spark):
    lines = [
        ("b", 2, " 12", "1", "5"), ("b", 2, " 12", "1", "5"), ("a", 10, "12", "1", "5"), ("a", 9, "+12", "1", "5.0"),
        ("a", 2, "7", None, "5"), ("a", 3, "7 ", None, "5"), ("a", 4, "x", "1", "5"), ("a", 5, None, "1", "6"), ("a", 6, "9223372036854775808", "1", "6"),
    ]
    lines = [(*line, "2026-04-01", "ok", None) for line in lines]
    landed = spark.createDataFrame(lines, "file_name string, line_no long, order_id string, user_id string, amount string, ts string, status string, channel string")
    assert rows(landing.first_row_per_order(landed)) == {(12, "a", 9, 3), (7, "a", 2, 2)}
    assert rows(landing.duplicate_order_conflicts(landed)) == {(12, 3, 2)}


@pytest.fixture(scope="module")
def store(spark):
    made = [
        (1, 1, "0.00", at(1, 9, 59), "failed"), (2, 1, "99.99", at(1, 9), "failed"), (3, 1, "100.00", at(1, 10), "Failed"),
        (4, 2, "2000.00", at(1, 9), None), (5, 2, "150.00", None, "failed"), (6, 3, "1.50", at(2, 0, 0), "completed"),
    ]
    return spark.createDataFrame([(order, user, D(amount), ts, status) for order, user, amount, ts, status in made], TXN_SCHEMA)


def test_amendments_of_stored_orders(spark, store):
    made = [
        (1, 1, "2000.00", None, 1), (2, 1, "2000.01", None, 5), (3, 1, None, "x" * 20, 3), (4, 1, None, "x" * 21, 6),
        (5, 2, "-0.01", "ok", 1), (6, 99, "-1.00", None, 1), (7, 3, None, None, 2),
    ]
    made = [(n, order, amount and D(amount), status, at(day), None) for n, order, amount, status, day in made]
    wanted = spark.createDataFrame(made, "amendment_id long, order_id long, new_amount decimal(12,2), new_status string, requested_at timestamp_ntz, reason string")
    assert rows(amendments.amendment_amount_violations(wanted, store)) == {(2, 1, D("2000.01")), (5, 2, D("-0.01"))}
    assert rows(amendments.amendment_history_per_order(store, wanted)) == {(1, 4, 2, 2, at(3)), (2, 1, 0, 1, None), (3, 1, 1, 0, at(2))}
    after = {r.order_id: (r.amount, r.status) for r in amendments.apply_transaction_amendments(store, wanted).collect()}
    assert after == {
        1: (D("2000.00"), "x" * 20), 2: (D("99.99"), "failed"), 3: (D("100.00"), "Failed"),
        4: (D("2000.00"), None), 5: (D("150.00"), "failed"), 6: (D("1.50"), "completed"),
    }


def test_users(store):
    first, second = at(1).date(), at(2).date()
    assert rows(transactions.user_daily_activity(store)) == {
        (1, first, 3, D("199.99"), 2), (2, first, 1, D("2000.00"), 0), (2, None, 1, D("150.00"), 1), (3, second, 1, D("1.50"), 0),
    }
    assert rows(transactions.user_failure_ratio(store)) == {(1, 3, 2, 2 / 3), (2, 2, 1, 0.5), (3, 1, 0, 0.0)}


def test_amounts_and_shares(store):
    first, second = at(1).date(), at(2).date()
    assert rows(transactions.amount_distribution(store)) == {
        ("failed", 0, 2, D("99.99")), ("failed", 100, 1, D("150.00")), ("Failed", 100, 1, D("100.00")), (None, 2000, 1, D("2000.00")), ("completed", 0, 1, D("1.50")),
    }
    assert rows(transactions.hourly_transaction_volume(store)) == {
        (at(1, 9), "failed", 2, D("99.99")), (at(1, 10), "Failed", 1, D("100.00")), (at(1, 9), None, 1, D("2000.00")),
        (None, "failed", 1, D("150.00")), (at(2, 0), "completed", 1, D("1.50")),
    }
    assert rows(transactions.daily_status_share(store)) == {
        (first, "failed", 2, 4, 0.5), (first, "Failed", 1, 4, 0.25), (first, None, 1, 4, 0.25), (None, "failed", 1, 1, 1.0), (second, "completed", 1, 1, 1.0),
    }
