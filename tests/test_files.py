"""Raw file readers: line numbers follow file order across splits, gzip included."""

from __future__ import annotations

import gzip
import os

import pyarrow.parquet as pq
import pytest

from compare import as_bag, diff
from paylake.operators import logs as L
from paylake.plans import jobs
from paylake.sources.files import read_log_files


def write_logs_like_table(sf_dir: str, root: str, compress: bool) -> dict:
    """Write each log file of the table as a real file, lines in line order; return the expected rows."""
    rows = pq.read_table(f"{sf_dir}/request_log_lines.parquet").to_pylist()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    expected = {}
    for name, lines in by_file.items():
        path = os.path.join(root, name.replace("/", "_") + ("" if compress else ".txt"))
        ordered = [lines.get(i, "") for i in range(1, max(lines) + 1)]
        text = "\n".join(ordered) + "\n"
        if compress:
            with gzip.open(path, "wt", encoding="utf-8") as f:
                f.write(text)
        else:
            with open(path, "w", encoding="utf-8") as f:
                f.write(text)
        for i, line in enumerate(ordered, start=1):
            expected[("file:" + path, i)] = line
    return expected


def test_gzip_logs_numbered_in_file_order(spark, sf_tiny, scratch_dir):
    expected = write_logs_like_table(sf_tiny, scratch_dir, compress=True)
    got = read_log_files(spark, scratch_dir).collect()
    assert {(r.file_name, r.line_no): r.line for r in got} == expected
    assert len(got) == len(expected)


def test_plain_logs_split_into_many_tasks_keep_numbering(spark, sf_tiny, scratch_dir):
    expected = write_logs_like_table(sf_tiny, scratch_dir, compress=False)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        lines = read_log_files(spark, scratch_dir)
        got = lines.collect()
        assert {(r.file_name, r.line_no): r.line for r in got} == expected
        # The rollup over the files equals the rollup over the table they came from.
        table = spark.read.parquet(f"{sf_tiny}/request_log_lines.parquet")
        want = L.hourly_error_metrics(L.log_records(table)).collect()
        have = L.hourly_error_metrics(L.log_records(lines)).collect()
        assert as_bag(have) == as_bag(want), diff(want, have)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


@pytest.mark.parametrize("cores", ["2", "16"])
@pytest.mark.parametrize("compress", [True, False])
def test_numbering_survives_a_change_of_cores(spark, sf_tiny, scratch_dir, cores, compress):
    expected = write_logs_like_table(sf_tiny, scratch_dir, compress)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "5")
    try:
        lines = read_log_files(spark, scratch_dir)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", cores)
        got = lines.collect()
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert len(got) == len(expected) and {(r.file_name, r.line_no): r.line for r in got} == expected


def test_log_rollup_job_from_gzip_files(spark, sf_tiny, scratch_dir):
    os.makedirs(scratch_dir + "/in")
    write_logs_like_table(sf_tiny, scratch_dir + "/in", compress=True)
    lines = read_log_files(spark, scratch_dir + "/in")
    out, rejects = scratch_dir + "/out", scratch_dir + "/rejects"
    counts = jobs.hourly_error_metrics(spark, lines, out, rejects)
    table = spark.read.parquet(f"{sf_tiny}/request_log_lines.parquet")
    want = L.hourly_error_metrics(L.log_records(table)).collect()
    have = spark.read.parquet(out).collect()
    assert as_bag(have) == as_bag(want), diff(want, have)
    assert counts["groups"] == len(want)
    bad = spark.read.parquet(rejects)
    assert counts["rejected_lines"] == bad.count() == L.malformed_log_lines(lines).count()
    assert as_bag(bad.collect()) == as_bag(L.malformed_log_lines(lines).collect())
    assert all(name.endswith(".snappy.parquet") for name in os.listdir(out) if name.startswith("part-"))
    # A rerun over lines without server errors overwrites the output with an empty dataset.
    calm = spark.createDataFrame([("f", 1, '{"status_code":200}')], "file_name string, line_no bigint, line string")
    assert jobs.hourly_error_metrics(spark, calm, out)["groups"] == 0
    assert spark.read.parquet(out).columns == ["timestamp", "endpoint", "count", "avg_size_bytes", "avg_response_time_ms"]
