"""Hourly and daily log metrics against plain-Python versions on the small tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

import brute_logs
from compare import as_bag, diff
from paylake.operators import logs as L


@pytest.fixture(scope="module", params=["sf_tiny", "sf_small", "odd_dir"])
def logs(request, spark):
    base = request.getfixturevalue(request.param)
    t = pq.read_table(f"{base}/request_log_lines.parquet").to_pylist()
    recs = brute_logs.records([(r["file_name"], r["line_no"], r["line"]) for r in t])
    return L.log_records(spark.read.parquet(f"{base}/request_log_lines.parquet")), recs


def hour(ts):
    return ts.replace(minute=0, second=0) if ts else None


def day(ts):
    return ts.date() if ts else None


def check(got, expected):
    got = [tuple(r) for r in got]
    assert as_bag(got) == as_bag(expected), diff(expected, got)


def test_hourly_status_class_counts(logs):
    records, recs = logs
    groups = defaultdict(lambda: [0] * 7)
    for r in recs:
        g = groups[(hour(r["timestamp"]), r["endpoint"])]
        g[0] += 1
        code = r["status_code"]
        if code is None:
            g[5] += 1
        elif 200 <= code < 300:
            g[1] += 1
        elif 300 <= code < 400:
            g[2] += 1
        elif 400 <= code < 500:
            g[3] += 1
        elif 500 <= code < 600:
            g[4] += 1
        else:
            g[6] += 1
    check(L.hourly_status_class_counts(records).collect(), [(*k, *v) for k, v in groups.items()])


def test_hourly_error_rate(logs):
    records, recs = logs
    groups = defaultdict(lambda: [0, 0])
    for r in recs:
        g = groups[(hour(r["timestamp"]), r["endpoint"])]
        g[0] += 1
        g[1] += int((r["status_code"] or 0) >= 500)
    check(L.hourly_error_rate(records).collect(), [(*k, n, e, e / n) for k, (n, e) in groups.items()])


def test_endpoint_daily_summary(logs):
    records, recs = logs
    groups = defaultdict(list)
    for r in recs:
        groups[(day(r["timestamp"]), r["endpoint"])].append(r)
    expected = []
    for k, rows in groups.items():
        rt = [r["response_time_ms"] for r in rows if r["response_time_ms"] is not None]
        sizes = [r["size_bytes"] for r in rows if r["size_bytes"] is not None]
        expected.append(
            (
                *k,
                len(rows),
                sum((r["status_code"] or 0) >= 500 for r in rows),
                sum(rt) / len(rt) if rt else None,
                max(rt) if rt else None,
                sum(sizes) if sizes else None,
            )
        )
    check(L.endpoint_daily_summary(records).collect(), expected)


def round2(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_daily_error_anomalies(logs):
    records, recs = logs
    counts = defaultdict(int)
    for r in recs:
        if (r["status_code"] or 0) >= 500 and r["timestamp"] is not None:
            counts[(r["endpoint"], day(r["timestamp"]))] += 1
    series = defaultdict(list)
    for (endpoint, d), c in counts.items():
        series[endpoint].append((d, c))
    expected = []
    for endpoint, rows in series.items():
        rows.sort()
        cs = [c for _, c in rows]
        for i, (d, c) in enumerate(rows):
            p = cs[i - 1] if i >= 1 else None
            w = cs[i - 7] if i >= 7 else None
            frame = cs[max(0, i - 6) : i + 1]
            s, n = sum(frame), len(frame)
            pct_change = round2(Decimal((c - p) * 100) / Decimal(p)) if p else None
            pct_dev = round2(Decimal((c * n - s) * 100) / Decimal(s)) if s > 0 else None
            if c * n * 10 > 15 * s:
                flag = "HIGH_ANOMALY"
            elif c * n * 10 > 11 * s:
                flag = "MODERATE_ANOMALY"
            elif c * n * 10 < 8 * s:
                flag = "LOW_ANOMALY"
            else:
                flag = "NORMAL"
            expected.append((d, endpoint, c, p, w, round2(Decimal(s) / Decimal(n)), pct_change, pct_dev, flag))
    got = L.daily_error_anomalies(records).collect()
    check(got, expected)
