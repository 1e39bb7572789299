"""Published SQL views return exactly the rows, in order, of the DataFrame reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paylake.operators import transactions as T
from paylake.plans import views
from paylake.plans.tables import TXN_SCHEMA

REPORTS = {
    "daily_transaction_summary": T.daily_transaction_summary,
    "daily_anomaly_detection": T.daily_anomaly_detection,
    "users_failed_transactions": T.users_failed_transactions,
}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_views_equal_reports(spark, request, folder):
    base = request.getfixturevalue(folder)
    path = f"{base}/txn_store.parquet"
    views.publish_transaction_views(spark, path)
    txn = spark.read.parquet(path)
    for name, report in REPORTS.items():
        assert spark.sql(f"SELECT * FROM {name}").collect() == report(txn).collect(), name


def test_flags_at_exact_thresholds(spark, scratch_dir):
    # Made-up counts per status over two days: 3 = 1.5 x mean(1, 3) for "a",
    # 2 = 0.8 x mean(3, 2) for "b" and 11 = 1.1 x mean(9, 11) for "c".
    counts = {"a": (1, 3), "b": (3, 2), "c": (9, 11)}
    rows, oid = [], 0
    for status, per_day in counts.items():
        for d, n in enumerate(per_day):
            for _ in range(n):
                oid += 1
                rows.append((oid, oid, Decimal("1.00"), dt.datetime(2026, 1, 1 + d, 12), status))
    spark.createDataFrame(rows, TXN_SCHEMA).write.parquet(scratch_dir + "/t")
    views.publish_transaction_views(spark, scratch_dir + "/t")
    flags = {r.status: r.anomaly_flag for r in spark.sql("SELECT * FROM daily_anomaly_detection").collect() if r.transaction_date.day == 2}
    assert flags == {"a": "MODERATE_ANOMALY", "b": "NORMAL", "c": "NORMAL"}
    txn = spark.read.parquet(scratch_dir + "/t")
    assert spark.sql("SELECT * FROM daily_anomaly_detection").collect() == T.daily_anomaly_detection(txn).collect()


def test_reports_with_parameters(spark, odd_dir):
    path = f"{odd_dir}/txn_store.parquet"
    views.publish_transaction_views(spark, path)
    txn = spark.read.parquet(path)

    def rows(sql):
        return {tuple(r) for r in spark.sql(sql).collect()}

    assert rows("SELECT * FROM daily_transactions_between()") == rows("SELECT * FROM daily_transaction_summary")
    assert rows("SELECT * FROM users_with_transactions()") == rows("SELECT * FROM users_failed_transactions")
    some_days = rows("SELECT * FROM daily_transactions_between(DATE'2026-04-01', last_day => DATE'2026-04-03')")
    april = (dt.date(2026, 4, 1), dt.date(2026, 4, 3))
    assert some_days == {r for r in rows("SELECT * FROM daily_transaction_summary") if r[0] and april[0] <= r[0] <= april[1]}
    wanted = T.users_failed_transactions(txn, status="completed", days=30, more_than=5)
    assert rows("SELECT * FROM users_with_transactions('completed', days => 30, more_than => 5)") == {tuple(r) for r in wanted.collect()}
