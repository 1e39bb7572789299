"""Casting and rule checks of landed CSV rows against a plain-Python restatement."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from compare import as_bag, diff
from paylake.operators import landing as Lnd

TS = re.compile(
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?))?(?:Z|[+-][0-9]{2}:[0-9]{2})?$"
)
RAW = "file_name string, line_no bigint, order_id string, user_id string, amount string, ts string, status string, channel string"


def py_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def py_amount(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 8 else None


def py_ts(s):
    if s is None:
        return None
    m = TS.match(s.strip(" "))
    if not m:
        return None
    day, clock = m.group(1), m.group(2)
    try:
        if clock is None:
            return dt.datetime.fromisoformat(day)
        frac = ""
        if "." in clock:
            clock, frac = clock.split(".")
        return dt.datetime.fromisoformat(f"{day} {clock}").replace(microsecond=int(frac.ljust(6, "0")) if frac else 0)
    except ValueError:
        return None


def py_rules(r):
    out = []
    if r["order_id"] is None:
        out.append(("null_order_id", None))
    if r["user_id"] is None:
        out.append(("null_user_id", None))
    if r["amount"] is None:
        out.append(("null_amount", None))
    if r["order_id"] is not None and py_int(r["order_id"]) is None:
        out.append(("bad_order_id", r["order_id"]))
    if r["user_id"] is not None and py_int(r["user_id"]) is None:
        out.append(("bad_user_id", r["user_id"]))
    amount = py_amount(r["amount"])
    if r["amount"] is not None and amount is None:
        out.append(("bad_amount", r["amount"]))
    if amount is not None and not (0 <= amount <= 2000):
        out.append(("amount_out_of_range", r["amount"]))
    if r["ts"] is not None and py_ts(r["ts"]) is None:
        out.append(("bad_ts", r["ts"]))
    if r["status"] is not None and len(r["status"]) > 20:
        out.append(("long_status", r["status"]))
    return out


# Made-up landed lines covering the odd spellings the casts must handle.
ODD_LINES = [
    ("b.csv", 2, " 12", "+7", "1.005", "2025-01-02T23:30:00-05:00", "completed", None),
    ("b.csv", 3, "9223372036854775808", "1.5", "NaN", "not-a-time", "x" * 21, "web"),
    ("b.csv", 4, None, None, None, None, None, None),
    ("b.csv", 5, "5", "6", "-0.004", "2025-02-30", "failed ", None),
    ("b.csv", 6, "5", "6", "2000.005", "2025-01-01", "", None),
    ("b.csv", 7, "-3", "6", "12,50", "2025-01-01 10:00:00.123Z", "ok", None),
    ("b.csv", 8, "4", "6", "1e3", "2025-01-01 10:00:00.1234567", "ok", None),
    ("b.csv", 9, "4", "6", "99999999.995", "2025-01-01T10:00:00Z", "ok", None),
]


def landing_rows(spark, base=None):
    if base is None:
        rows = [dict(zip(["file_name", "line_no", "order_id", "user_id", "amount", "ts", "status", "channel"], r)) for r in ODD_LINES]
        return spark.createDataFrame(ODD_LINES, RAW), rows
    rows = pq.read_table(f"{base}/txn_landing.parquet").to_pylist()
    return spark.read.parquet(f"{base}/txn_landing.parquet"), rows


@pytest.mark.parametrize("folder", [None, "sf_tiny", "odd_dir"])
def test_casts_and_rules(spark, request, folder):
    base = request.getfixturevalue(folder) if folder else None
    df, rows = landing_rows(spark, base)
    lines = {}
    for r in rows:
        lines.setdefault((r["file_name"], r["line_no"]), r)
    expected = [
        (f, n, py_int(r["order_id"]), py_int(r["user_id"]), py_amount(r["amount"]), py_ts(r["ts"]), r["status"])
        for (f, n), r in lines.items()
    ]
    got = [tuple(r) for r in Lnd.cast_transaction_rows(df).collect()]
    assert as_bag(got) == as_bag(expected), diff(expected, got)
    expected_rules = [(f, n, rule, raw) for (f, n), r in lines.items() for rule, raw in py_rules(r)]
    got_rules = [tuple(r) for r in Lnd.quarantine_invalid_transactions(df).collect()]
    assert as_bag(got_rules) == as_bag(expected_rules), diff(expected_rules, got_rules)
    per_file = Counter((f, rule) for f, _, rule, _ in expected_rules)
    got_counts = {(r.file_name, r.rule): r.violations for r in Lnd.transaction_rule_violations(df).collect()}
    assert got_counts == dict(per_file)


def test_odd_spellings(spark):
    df, _ = landing_rows(spark)
    got = {r.line_no: r for r in Lnd.cast_transaction_rows(df).collect()}
    assert got[2].order_id == 12 and got[2].user_id == 7 and got[2].amount == Decimal("1.01")
    assert got[2].ts == dt.datetime(2025, 1, 2, 23, 30)
    assert got[5].amount == Decimal("0.00") and got[5].ts is None
    assert got[7].ts == dt.datetime(2025, 1, 1, 10, 0, 0, 123000)
