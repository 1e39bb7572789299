"""Log reports run by name read only the record columns they need and still give the full answer."""

from __future__ import annotations

import pytest

from compare import as_bag, diff
from paylake.operators import logs as L
from paylake.plans import catalog

NAMES = [
    "hourly_error_metrics",
    "hourly_status_class_counts",
    "hourly_error_rate",
    "endpoint_daily_summary",
    "top_error_endpoints_daily",
    "daily_error_anomalies",
    "slowest_server_errors",
    "late_log_lines",
    "duplicate_log_requests",
    "error_metrics_by_host",
    "client_sessions",
    "approx_endpoint_latency_percentiles",
    "approx_distinct_clients_per_endpoint",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_pruned_records_give_the_same_rows(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{base}/request_log_lines.parquet")
    expected = getattr(L, name)(L.log_records(lines)).collect()
    got = getattr(catalog, name)(spark, base).collect()
    assert as_bag(got) == as_bag(expected), diff(expected, got)
