"""The growing hourly rollup: every file counts once, and only touched hours are written."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pytest

import brute_logs
from compare import as_bag, diff
from paylake.plans import catalog, log_rollup

LINES = "file_name string, line_no bigint, line string"
METRICS = ("timestamp", "endpoint", "count", "avg_size_bytes", "avg_response_time_ms")


def line(hour: int | None, endpoint: str = "/pay", status: int = 500, size: int | None = 10) -> str:
    """A made-up request; without an hour its time can't be read."""
    time = "soon" if hour is None else f"2026-05-01T{hour:02}:30:00Z"
    return json.dumps({"timestamp": time, "endpoint": endpoint, "status_code": status, "size_bytes": size, "response_time_ms": 4})


def lines_of(spark, files: dict[str, list[str]]):
    return spark.createDataFrame([(name, n, text) for name, texts in files.items() for n, text in enumerate(texts, 1)], LINES)


def stored(spark, store):
    return {(r.timestamp and r.timestamp.hour, r.endpoint): (r["count"], r.avg_size_bytes, r.number) for r in log_rollup.stored_error_metrics(spark, store).collect()}


def test_folds_add_up_and_leave_other_hours_alone(spark, scratch_dir):
    first = {"a": [line(1), line(1, size=None), line(2), line(None)], "b": [line(3, status=200)]}
    assert log_rollup.fold_log_lines(spark, lines_of(spark, first), scratch_dir) == 1
    assert stored(spark, scratch_dir) == {(1, "/pay"): (2, 10.0, 1), (2, "/pay"): (1, 10.0, 1), (None, "/pay"): (1, 10.0, 1)}
    # File a comes again beside a new file with a late line.
    second = first | {"c": [line(1, size=40), line(1, "/new", size=None), line(None)]}
    assert log_rollup.fold_log_lines(spark, lines_of(spark, second), scratch_dir) == 2
    after = {(1, "/pay"): (3, 25.0, 2), (1, "/new"): (1, None, 2), (2, "/pay"): (1, 10.0, 1), (None, "/pay"): (2, 10.0, 2)}
    assert stored(spark, scratch_dir) == after
    written = spark.read.parquet(scratch_dir + "/hours").groupBy("fold").count().collect()
    assert sorted(r["count"] for r in written) == [3, 3]
    assert log_rollup.fold_log_lines(spark, lines_of(spark, second), scratch_dir) is None
    assert stored(spark, scratch_dir) == after


def test_a_fold_that_stopped_before_its_ledger_entry_counts_nothing(spark, scratch_dir, monkeypatch):
    log_rollup.fold_log_lines(spark, lines_of(spark, {"a": [line(1)]}), scratch_dir)
    new = lines_of(spark, {"b": [line(1), line(2)]})
    with monkeypatch.context() as stop, pytest.raises(TypeError):
        stop.setattr(log_rollup, "_finish", None)
        log_rollup.fold_log_lines(spark, new, scratch_dir)
    assert stored(spark, scratch_dir) == {(1, "/pay"): (1, 10.0, 1)}
    assert log_rollup.fold_log_lines(spark, new, scratch_dir) == 2
    assert stored(spark, scratch_dir) == {(1, "/pay"): (2, 10.0, 2), (2, "/pay"): (1, 10.0, 2)}


def test_files_of_a_folder(spark, scratch_dir):
    logs, store, refused = Path(scratch_dir, "logs"), scratch_dir + "/store", scratch_dir + "/refused"
    logs.mkdir()

    def land(name: str, texts: list[str], cut: int = 0) -> None:
        data = gzip.compress("\n".join(texts).encode())
        (logs / name).write_bytes(data[: len(data) - cut])

    land("a.gz", [line(1)])
    land("none.gz", [])
    land("damaged.gz", [line(1)], cut=5)
    assert log_rollup.fold_log_location(spark, str(logs), store, refused) == 1
    assert [(Path(r.path).name, r.reason) for r in spark.read.parquet(refused).collect()] == [("damaged.gz", "not_gzip")]
    assert log_rollup.folded_files(spark, store).count() == 2
    assert log_rollup.fold_log_location(spark, str(logs), store) is None
    land("damaged.gz", [line(1), line(2)])
    assert log_rollup.fold_log_location(spark, str(logs), store) == 2
    assert stored(spark, store) == {(1, "/pay"): (2, 10.0, 2), (2, "/pay"): (1, 10.0, 2)}


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_given_logs(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/request_log_lines.parquet").select("file_name", "line_no", "line").collect()]
    since = spark.sql("select timestamp_ntz '2026-05-25 00:00:00'").first()[0]
    new = {r.path for r in spark.read.parquet(f"{base}/file_listing.parquet").collect() if r.modified_at >= since}
    touched = {hour for hour, *_ in brute_logs.hourly_error_metrics([r for r in rows if r[0] in new])}
    expected = [(*group, group[0] in touched) for group in brute_logs.hourly_error_metrics(rows)]
    found = catalog.incremental_hourly_error_metrics(spark, base).select(*METRICS, "recomputed").collect()
    assert as_bag(found) == as_bag(expected), diff(expected, found)


def test_no_lines_at_all(spark, scratch_dir):
    assert log_rollup.fold_log_lines(spark, spark.createDataFrame([], LINES), scratch_dir) is None
    assert stored(spark, scratch_dir) == {}
