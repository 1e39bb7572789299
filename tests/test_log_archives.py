"""Gzip log files from their folder to hourly metrics; the files are made up for the tests."""

import gzip
import json
from pathlib import Path

from paylake.plans import jobs
from paylake.sources.log_archives import archive_lines


def record(hour: int, status: int, size: int | None = 10) -> str:
    fields = {"timestamp": f"2026-05-01T{hour:02}:30:00Z", "endpoint": "/pay", "status_code": status, "size_bytes": size}
    return json.dumps(fields | {"response_time_ms": 4})


def test_lines_and_refused_files(spark):
    two = gzip.compress(b"a\r\nb\rc") + gzip.compress(b"d\n\ne\n")
    files = [
        ("two members", two),
        ("cut off", two[:-3]),
        ("plain", b"a\nb\n"),
        ("latin", gzip.compress(b"ok\n\xe9\n")),
        ("nothing", b""),
        ("no lines", gzip.compress(b"")),
    ]
    found = archive_lines(spark.createDataFrame(files, "path string, content binary")).collect()
    assert [(r.line_no, r.line) for r in found if r.file_name == "two members"] == [(1, "a"), (2, "b"), (3, "cd"), (4, ""), (5, "e")]
    refused = {r.file_name: r.refused for r in found if r.refused}
    assert refused == {"cut off": "not_gzip", "plain": "not_gzip", "latin": "not_utf8", "nothing": "empty"}
    assert len(found) == 5 + len(refused)


def test_rollup_from_a_folder(spark, scratch_dir):
    source, out = Path(scratch_dir, "logs"), scratch_dir + "/out"
    source.mkdir()
    lines = [record(1, 500), record(1, 500), record(1, 503, None), record(1, 200), record(2, 502), "not json"]
    (source / "good.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    (source / "bad.gz").write_bytes(gzip.compress(record(1, 500).encode())[:-5])
    for _ in range(2):  # a rerun replaces the output
        counts = jobs.roll_up_log_location(spark, str(source), out + "/metrics", out + "/refused", out + "/rejects")
        assert counts == {"groups": 2, "rejected_lines": 1, "refused_files": 1}
    found = {r.timestamp.hour: (r["count"], r.avg_size_bytes) for r in spark.read.parquet(out + "/metrics").collect()}
    assert found == {1: (3, 10.0), 2: (1, 10.0)}


def test_rollup_of_no_files(spark, scratch_dir):
    none = spark.createDataFrame([], "path string, content binary")
    counts = jobs.roll_up_log_archives(spark, none, *(f"{scratch_dir}/{name}" for name in ("metrics", "refused", "rejects")))
    assert counts == {"groups": 0, "rejected_lines": 0, "refused_files": 0}
