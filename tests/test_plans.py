"""Physical plans: no Python in any report, filters and columns reach the scan, one window where one suffices."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from paylake.plans import catalog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Reports that write tables or run streams as part of producing their result.
WRITERS = {
    "publish_transaction_views",
    "layout_transactions_by_date",
    "layout_transactions_by_date_status",
    "transactions_in_date_range",
    "refresh_daily_summary_after_load",
}
REPORTS = sorted(
    name
    for name, fn in inspect.getmembers(catalog, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == catalog.__name__ and not name.startswith("stream_") and name not in WRITERS
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, sf_tiny, name):
    plan = plan_text(getattr(catalog, name)(spark, sf_tiny))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_repeat_failures_push_the_status_filter_into_the_scan(spark, sf_tiny):
    text = formatted_plan(catalog.users_failed_transactions(spark, sf_tiny))
    assert "EqualTo(status,failed)" in text
    assert "ReadSchema: struct<user_id:bigint,ts:timestamp_ntz,status:string>" in text


def test_summary_reads_only_its_columns(spark, sf_tiny):
    text = formatted_plan(catalog.daily_transaction_summary(spark, sf_tiny))
    assert "ReadSchema: struct<user_id:bigint,amount:decimal(10,2),ts:timestamp_ntz,status:string>" in text


def test_anomalies_use_one_window(spark, sf_tiny):
    plan = plan_text(catalog.daily_anomaly_detection(spark, sf_tiny))
    assert plan.count("Window [") == 1


def test_log_rollup_decodes_each_line_once(spark, sf_tiny):
    plan = plan_text(catalog.hourly_error_metrics(spark, sf_tiny))
    assert plan.count("parseJson") == 1
