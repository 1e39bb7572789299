"""Log decoding and rollups against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import json
import random

import pyarrow.parquet as pq
import pytest

import brute_logs
from compare import as_bag, diff
from paylake.operators import logs as L

LINE_SCHEMA = "file_name string, line_no bigint, line string"

# Made-up log lines: the golden rollup case plus every kind of reject.
GOLDEN = [
    '{"timestamp":"2025-01-01T10:00:00Z","endpoint":"/a","status_code":500,"size_bytes":100,"response_time_ms":10}',
    '{"timestamp":"2025-01-01T10:59:59Z","endpoint":"/a","status_code":503,"size_bytes":300,"response_time_ms":30}',
    '{"timestamp":"2025-01-01T10:30:00Z","endpoint":"/a","status_code":600,"response_time_ms":50}',
    '{"timestamp":"2025-01-01T11:00:00Z","endpoint":"/a","status_code":500.0,"size_bytes":7,"response_time_ms":1.5}',
    '{"timestamp":"2025-01-01T10:00:00Z","endpoint":"/a","status_code":499,"method":"GET"}',
    '{"timestamp":"2025-01-01T10:00:00Z","endpoint":"/a","size_bytes":1}',
    '{"timestamp":"yesterday","endpoint":"/b","status_code":500,"size_bytes":40,"response_time_ms":4}',
    '{"timestamp":"2025-01-01T10:00:00Z","status_code":502}',
    "",
    '{"timestamp":',
]
EXTRA_REJECTS = [
    "42",
    "null",
    '[{"status_code":504}]',
    '{"status_code":"503"}',
    "{'status_code':506}",
    '{"status_code":507} junk',
    '{"status_code":508}]',
    '{"status_code":509},0]',
    '{"status_code":NaN}',
    '{"endpoint":12,"status_code":510}',
    "NaN",
]
ACCEPTED_EXTRA = ['{"status_code":null}', ' {"status_code":501, "endpoint":"/caf\\u00e9", "trace":{"a":[1,2]}} ']


def frame(spark, lines, file_name="logs/h1/2025-01-01/access.log.gz"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA), rows


def test_golden_rollup(spark):
    df, _ = frame(spark, GOLDEN)
    got = L.hourly_error_metrics(L.log_records(df)).collect()
    expected = [
        (dt.datetime(2025, 1, 1, 10), "/a", 3, 200.0, 30.0),
        (dt.datetime(2025, 1, 1, 11), "/a", 1, 7.0, 1.5),
        (dt.datetime(2025, 1, 1, 10), None, 1, None, None),
        (None, "/b", 1, 40.0, 4.0),
    ]
    assert as_bag(got) == as_bag(expected), diff(expected, got)
    rejected = L.malformed_log_lines(df).collect()
    assert sorted(r.line_no for r in rejected) == [9, 10]


def test_extra_rejects_leave_rollup_unchanged(spark):
    df, _ = frame(spark, GOLDEN + EXTRA_REJECTS + ['{"status_code":null}'])
    base, _ = frame(spark, GOLDEN)
    assert as_bag(L.hourly_error_metrics(L.log_records(df)).collect()) == as_bag(
        L.hourly_error_metrics(L.log_records(base)).collect()
    )
    rejected = {r.line for r in L.malformed_log_lines(df).collect()}
    assert set(EXTRA_REJECTS) <= rejected
    assert '{"status_code":null}' not in rejected


def test_decoding_matches_python(spark):
    df, rows = frame(spark, GOLDEN + EXTRA_REJECTS + ACCEPTED_EXTRA)
    got = [tuple(r) for r in L.parse_log_lines(df).collect()]
    expected = [tuple(r.values()) for r in brute_logs.records(rows)]
    assert as_bag(got) == as_bag(expected), diff(expected, got)


def test_copies_count_once(spark):
    df, rows = frame(spark, GOLDEN)
    doubled = df.unionByName(df)
    got = L.hourly_error_metrics(L.log_records(doubled)).collect()
    assert as_bag(got) == as_bag(brute_logs.hourly_error_metrics(rows + rows))


def _table_rows(folder):
    t = pq.read_table(f"{folder}/request_log_lines.parquet").to_pylist()
    return [(r["file_name"], r["line_no"], r["line"]) for r in t]


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_tables_match_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = _table_rows(base)
    df = spark.read.parquet(f"{base}/request_log_lines.parquet")
    got = L.hourly_error_metrics(L.log_records(df)).collect()
    expected = brute_logs.hourly_error_metrics(rows)
    assert as_bag(got) == as_bag(expected), diff(expected, got)
    bad = [(r.file_name, r.line_no, r.line) for r in L.malformed_log_lines(df).collect()]
    assert as_bag(bad) == as_bag(brute_logs.malformed(rows))


def fuzz_lines(n: int, seed: int) -> list[str]:
    """Made-up log lines: valid objects, then a share of them corrupted in typical ways."""
    rng = random.Random(seed)
    numbers = [500, 503.0, 200, 404, -1, 0, 1e3, 250.5, 502, None]
    values = numbers * 4 + ["500", True, "x", [1], {"a": 1}, float("nan")]
    times = ["2025-01-01T10:00:00Z"] * 6 + ["2025-01-01T10:00:00", "2025-01-01 10:00:00Z", "2025-13-01T10:00:00Z", 7, None]
    out = []
    for _ in range(n):
        obj = {}
        for key in ("status_code", "size_bytes", "response_time_ms"):
            if rng.random() < 0.8:
                obj[key] = rng.choice(values)
        if rng.random() < 0.9:
            obj["timestamp"] = rng.choice(times)
        if rng.random() < 0.9:
            obj["endpoint"] = rng.choice(["/a", "/b", "/a", "/b", "", 12, None, "/café"])
        if rng.random() < 0.5:
            obj["client"] = rng.choice(["c1", "c2", None, 3])
        text = json.dumps(obj, allow_nan=True, ensure_ascii=rng.random() < 0.5)
        kind = rng.random()
        if kind < 0.05:
            text = text[: rng.randrange(len(text))]
        elif kind < 0.10:
            text = text + rng.choice([" junk", "]", ",0]", "}", " ", "\t"])
        elif kind < 0.13:
            text = text.replace('"', "'")
        elif kind < 0.16:
            text = "[" + text + "]"
        elif kind < 0.19 and text != "{}":
            text = text[:-1] + ', "status_code": 1}'
        elif kind < 0.21:
            text = rng.choice(["", " ", "null", "42", '"s"', "NaN", "Infinity", "{}"])
        out.append(text)
    return out


def test_fuzzed_lines_match_python(spark):
    df, rows = frame(spark, fuzz_lines(3000, seed=5))
    got = [tuple(r) for r in L.parse_log_lines(df).collect()]
    expected = [tuple(r.values()) for r in brute_logs.records(rows)]
    assert as_bag(got) == as_bag(expected), diff(expected, got)
    bad = [(r.file_name, r.line_no, r.line) for r in L.malformed_log_lines(df).collect()]
    assert as_bag(bad) == as_bag(brute_logs.malformed(rows))
