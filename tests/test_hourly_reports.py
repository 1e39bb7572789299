"""Error streaks, failures beside errors, and the summary by normalised status, on small made-up rows."""

import datetime as dt
from decimal import Decimal

from paylake.operators import logs, transactions


def at(day: int, hour: int, minute: int = 5) -> dt.datetime:
    return dt.datetime(2026, 5, day, hour, minute)


def test_streaks_cross_midnight_and_end_at_gaps(spark):
    rows = [
        ("/a", at(1, 22), 500.0), ("/a", at(1, 23), 500.0), ("/a", at(1, 23, 50), 503.0), ("/a", at(2, 0), 500.0),
        ("/a", at(2, 1), 200.0), ("/a", at(2, 2), 500.0), (None, at(2, 0), 500.0), ("/a", None, 500.0), ("/b", at(2, 0), None),
    ]
    records = spark.createDataFrame(rows, "endpoint string, timestamp timestamp_ntz, status_code double")
    found = {tuple(r) for r in logs.endpoint_error_streaks(records).collect()}
    assert found == {
        ("/a", at(1, 22, 0), at(2, 0, 0), 3, 4),
        ("/a", at(2, 2, 0), at(2, 2, 0), 1, 1),
        (None, at(2, 0, 0), at(2, 0, 0), 1, 1),
    }


def test_failures_beside_errors(spark):
    paid = [(at(1, 1), "failed"), (at(1, 1), "Failed"), (at(1, 1), None), (at(1, 2), "completed"), (None, "failed")]
    asked = [(at(1, 1), 500.0), (at(1, 3), 200.0), (at(1, 3), None), (None, 500.0)]
    found = logs.hourly_failures_and_errors(
        spark.createDataFrame(paid, "ts timestamp_ntz, status string"),
        spark.createDataFrame(asked, "timestamp timestamp_ntz, status_code double"),
    )
    assert {tuple(r) for r in found.collect()} == {
        (at(1, 1, 0), 3, 1, 1 / 3, 1, 1, 1.0),
        (at(1, 2, 0), 1, 0, 0.0, 0, 0, None),
        (at(1, 3, 0), 0, 0, None, 2, 0, 0.0),
    }


def test_spellings_of_a_status_count_as_one(spark):
    rows = [(1, "FAILED"), (1, " failed "), (2, "Failed"), (3, None), (3, "  "), (4, "fa iled")]
    rows = [(i, user, Decimal("1.50"), at(1, 1), status) for i, (user, status) in enumerate(rows)]
    txns = spark.createDataFrame(rows, "order_id long, user_id long, amount decimal(10,2), ts timestamp_ntz, status string")
    found = transactions.status_normalized_daily_summary(txns).collect()
    assert [(r.status, r.transaction_count, r.unique_users) for r in found] == [("", 1, 1), ("fa iled", 1, 1), ("failed", 3, 2), (None, 1, 1)]
