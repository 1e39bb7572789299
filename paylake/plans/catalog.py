"""Every report and job as a function of ``(spark, table_folder)``.

Each function reads the tables it needs from ``<table_folder>/<name>.parquet``
and returns a lazy DataFrame. Jobs whose point is a write (layouts, views,
database round trips) write below the shared checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators import amendments as amend
from paylake.operators import ingest, landing, silence, users
from paylake.operators import logs as logops
from paylake.operators import transactions as txnops
from paylake.plans import active_users, jobs, log_rollup, tables, transaction_table, version_history, views
from paylake.sources.files import list_files
from paylake.sources.tables import read_table, spread, table_path
from paylake.session import cut_lineage, work_path
from paylake.streaming import load as stream_load
from paylake.streaming import logs as stream_logs
from paylake.streaming import sinks
from paylake.streaming import transactions as stream_txn


def _txn(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "txn_store")


def _records(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Usable log records carrying only ``columns`` (all record columns when none are named)."""
    return logops.log_records(_lines(spark, base), columns or logops.RECORD_COLUMNS)


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "request_log_lines"))


def _landing(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "txn_landing")


def _load_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, base, "batch_manifest"),
        read_table(spark, base, "file_listing"),
        _landing(spark, base),
        _txn(spark, base),
    )


# Transaction reports.


def daily_transaction_summary(spark: SparkSession, base: str) -> DataFrame:
    return txnops.daily_transaction_summary(_txn(spark, base))


def daily_anomaly_detection(spark: SparkSession, base: str) -> DataFrame:
    return txnops.daily_anomaly_detection(_txn(spark, base))


def users_failed_transactions(spark: SparkSession, base: str) -> DataFrame:
    return txnops.users_failed_transactions(_txn(spark, base))


def users_failed_transactions_history(spark: SparkSession, base: str) -> DataFrame:
    return txnops.users_failed_transactions_history(_txn(spark, base))


def user_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    return txnops.user_daily_activity(_txn(spark, base))


def user_failure_ratio(spark: SparkSession, base: str) -> DataFrame:
    return txnops.user_failure_ratio(_txn(spark, base))


def daily_status_share(spark: SparkSession, base: str) -> DataFrame:
    return txnops.daily_status_share(_txn(spark, base))


def hourly_transaction_volume(spark: SparkSession, base: str) -> DataFrame:
    return txnops.hourly_transaction_volume(_txn(spark, base))


def amount_distribution(spark: SparkSession, base: str) -> DataFrame:
    return txnops.amount_distribution(_txn(spark, base))


def top_users_by_amount(spark: SparkSession, base: str) -> DataFrame:
    return txnops.top_users_by_amount(_txn(spark, base))


def status_value_inventory(spark: SparkSession, base: str) -> DataFrame:
    return txnops.status_value_inventory(_txn(spark, base))


def approx_unique_users_daily(spark: SparkSession, base: str) -> DataFrame:
    return txnops.approx_unique_users_daily(_txn(spark, base))


def approx_amount_quantiles_daily(spark: SparkSession, base: str) -> DataFrame:
    return txnops.approx_amount_quantiles_daily(_txn(spark, base))


def status_normalized_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return txnops.status_normalized_daily_summary(_txn(spark, base))


def weekly_user_retention(spark: SparkSession, base: str) -> DataFrame:
    return users.weekly_user_retention(_txn(spark, base))


def failed_payment_recovery(spark: SparkSession, base: str) -> DataFrame:
    return users.failed_payment_recovery(_txn(spark, base))


def rolling_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Exact daily, weekly and monthly active users, from the users that a load stored."""
    store = _fresh(spark, "active_users")
    active_users.store_load(_txn(spark, base), store, "first")
    return active_users.rolling_active_users(active_users.stored_users(spark, store))


# Amendments.


def amendment_amount_violations(spark: SparkSession, base: str) -> DataFrame:
    return amend.amendment_amount_violations(read_table(spark, base, "txn_amendments"), _txn(spark, base))


def amendment_history_per_order(spark: SparkSession, base: str) -> DataFrame:
    return amend.amendment_history_per_order(_txn(spark, base), read_table(spark, base, "txn_amendments"))


def apply_transaction_amendments(spark: SparkSession, base: str) -> DataFrame:
    return amend.apply_transaction_amendments(_txn(spark, base), read_table(spark, base, "txn_amendments"))


def transaction_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each order, from a history recorded with all amendments."""
    name = f"paylake_versions_{uuid.uuid4().hex}"
    version_history.record_versions(spark, name, _txn(spark, base), read_table(spark, base, "txn_amendments"), _fresh(spark, "versions"))
    return spark.table(name)


def summary_changes_from_amendments(spark: SparkSession, base: str) -> DataFrame:
    return amend.summary_changes(_txn(spark, base), read_table(spark, base, "txn_amendments"))


# File arrival and the load.


def audit_input_files(spark: SparkSession, base: str) -> DataFrame:
    return ingest.audit_input_files(read_table(spark, base, "batch_manifest"), read_table(spark, base, "file_listing"))


def unexpected_files(spark: SparkSession, base: str) -> DataFrame:
    return ingest.unexpected_files(read_table(spark, base, "batch_manifest"), read_table(spark, base, "file_listing"))


def daily_file_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    return ingest.daily_file_arrival_report(read_table(spark, base, "batch_manifest"), read_table(spark, base, "file_listing"))


def load_transactions(spark: SparkSession, base: str) -> DataFrame:
    return ingest.rows_to_insert(*_load_inputs(spark, base))


def batch_load_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return ingest.batch_load_outcomes(*_load_inputs(spark, base))


def load_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return ingest.load_reconciliation(*_load_inputs(spark, base))


def load_transaction_files(spark: SparkSession, base: str) -> DataFrame:
    """The rows that a load of the raw CSV files inserts, with the file and record each comes from."""
    files = read_table(spark, base, "txn_files")
    records = jobs.stored_file_records(spark, spread(files))
    first = ingest.first_rows_of_lines(ingest.file_outcomes(files, records), records)
    return ingest.exclude_stored(first, _txn(spark, base)).withColumnsRenamed({"file_name": "path", "line_no": "record_no"})


def anomaly_changes_after_load(spark: SparkSession, base: str) -> DataFrame:
    """Anomaly flags that change when the raw CSV files are loaded into a copy of the table."""
    root = _fresh(spark, "anomaly_changes")
    tables.ensure_table(spark, root + "/table")
    _txn(spark, base).write.mode("append").parquet(root + "/table")
    files = spread(read_table(spark, base, "txn_files"))
    jobs.load_files_and_compare_flags(spark, files, root + "/table", root + "/changes", root + "/outcomes")
    return spark.read.parquet(root + "/changes")


def refresh_daily_summary_after_load(spark: SparkSession, base: str) -> DataFrame:
    manifest, listing, landed, store = _load_inputs(spark, base)
    # The load materialises the rows it inserts once; the refresh reads that copy.
    inserted = cut_lineage(ingest.rows_to_insert(manifest, listing, landed, store))
    after = store.unionByName(inserted.select(*tables.TXN_COLUMNS))
    previous = txnops.daily_transaction_summary(store)
    return jobs.refreshed_summary(previous, after, inserted)


def transaction_table_status(spark: SparkSession, base: str) -> DataFrame:
    return tables.table_status(spark, table_path(base, "txn_store"))


# Landed rows.


def cast_transaction_rows(spark: SparkSession, base: str) -> DataFrame:
    return landing.cast_transaction_rows(_landing(spark, base))


def quarantine_invalid_transactions(spark: SparkSession, base: str) -> DataFrame:
    return landing.quarantine_invalid_transactions(_landing(spark, base))


def transaction_rule_violations(spark: SparkSession, base: str) -> DataFrame:
    return landing.transaction_rule_violations(_landing(spark, base))


def first_row_per_order(spark: SparkSession, base: str) -> DataFrame:
    return landing.first_row_per_order(_landing(spark, base))


def conflicting_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    return landing.conflicting_redeliveries(_landing(spark, base), _txn(spark, base))


def duplicate_order_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return landing.duplicate_order_conflicts(_landing(spark, base))


def late_transactions(spark: SparkSession, base: str) -> DataFrame:
    return landing.late_transactions(_landing(spark, base))


# Request logs.


def hourly_error_metrics(spark: SparkSession, base: str) -> DataFrame:
    return logops.hourly_error_metrics(logops.log_records(_lines(spark, base), logops.ROLLUP_COLUMNS))


def parse_log_lines(spark: SparkSession, base: str) -> DataFrame:
    return logops.parse_log_lines(_lines(spark, base))


def malformed_log_lines(spark: SparkSession, base: str) -> DataFrame:
    return logops.malformed_log_lines(_lines(spark, base))


def detect_log_columns(spark: SparkSession, base: str) -> DataFrame:
    return logops.detect_log_columns(_lines(spark, base))


def log_key_inventory(spark: SparkSession, base: str) -> DataFrame:
    return logops.log_key_inventory(_lines(spark, base))


def conform_log_records(spark: SparkSession, base: str) -> DataFrame:
    return logops.conform_log_records(cut_lineage(logops.object_lines(_lines(spark, base))))


def hourly_status_class_counts(spark: SparkSession, base: str) -> DataFrame:
    return logops.hourly_status_class_counts(_records(spark, base, "timestamp", "endpoint", "status_code"))


def hourly_error_rate(spark: SparkSession, base: str) -> DataFrame:
    return logops.hourly_error_rate(_records(spark, base, "timestamp", "endpoint", "status_code"))


def endpoint_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return logops.endpoint_daily_summary(_records(spark, base, "timestamp", "endpoint", "status_code", "size_bytes", "response_time_ms"))


def top_error_endpoints_daily(spark: SparkSession, base: str) -> DataFrame:
    return logops.top_error_endpoints_daily(_records(spark, base, "timestamp", "endpoint", "status_code"))


def daily_error_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return logops.daily_error_anomalies(_records(spark, base, "timestamp", "endpoint", "status_code"))


def slowest_server_errors(spark: SparkSession, base: str) -> DataFrame:
    return logops.slowest_server_errors(_records(spark, base, "endpoint", "status_code", "response_time_ms"))


def late_log_lines(spark: SparkSession, base: str) -> DataFrame:
    return logops.late_log_lines(cut_lineage(_records(spark, base, "timestamp")))


def duplicate_log_requests(spark: SparkSession, base: str) -> DataFrame:
    return logops.duplicate_log_requests(_records(spark, base, "request_id"))


def hourly_error_metrics_by_request(spark: SparkSession, base: str) -> DataFrame:
    return logops.hourly_error_metrics_by_request(_records(spark, base, *logops.ROLLUP_COLUMNS, "request_id"))


def error_metrics_by_host(spark: SparkSession, base: str) -> DataFrame:
    return logops.error_metrics_by_host(_records(spark, base, "timestamp", "status_code"))


def client_sessions(spark: SparkSession, base: str) -> DataFrame:
    return logops.client_sessions(_records(spark, base, "timestamp", "status_code", "client"))


def approx_endpoint_latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return logops.approx_endpoint_latency_percentiles(_records(spark, base, "timestamp", "endpoint", "response_time_ms"))


def approx_distinct_clients_per_endpoint(spark: SparkSession, base: str) -> DataFrame:
    return logops.approx_distinct_clients_per_endpoint(_records(spark, base, "timestamp", "endpoint", "client"))


def endpoint_error_streaks(spark: SparkSession, base: str) -> DataFrame:
    return logops.endpoint_error_streaks(_records(spark, base, "timestamp", "endpoint", "status_code"))


def hourly_failures_and_errors(spark: SparkSession, base: str) -> DataFrame:
    return logops.hourly_failures_and_errors(_txn(spark, base), _records(spark, base, "timestamp", "status_code"))


def silent_hours(spark: SparkSession, base: str) -> DataFrame:
    return silence.silent_hours(cut_lineage(silence.active_hours(_txn(spark, base), _records(spark, base, "timestamp"))))


def roll_up_log_files(spark: SparkSession, base: str) -> DataFrame:
    root = _fresh(spark, "log_rollup")
    files = spread(read_table(spark, base, "log_files"))
    jobs.roll_up_log_archives(spark, files, root + "/metrics", root + "/refused", root + "/rejects")
    return spark.read.parquet(root + "/metrics")


def incremental_hourly_error_metrics(spark: SparkSession, base: str, since: str = "2026-05-25 00:00:00") -> DataFrame:
    """The hourly rollup after the files that landed from ``since`` on were folded in, and which hours they touched."""
    store, lines = _fresh(spark, "log_rollup"), _lines(spark, base)
    landed = read_table(spark, base, "file_listing").filter(F.col("modified_at") >= F.lit(since).cast("timestamp_ntz"))
    landed = landed.select(F.col("path").alias("file_name"))
    log_rollup.fold_log_lines(spark, lines.join(landed, "file_name", "left_anti"), store)
    last = log_rollup.fold_log_lines(spark, lines.join(landed, "file_name", "left_semi"), store)
    metrics = log_rollup.stored_error_metrics(spark, store)
    return metrics.withColumn("recomputed", F.col("number") == (last or 0)).drop("number")


# Views and layouts (these write).


def publish_transaction_views(spark: SparkSession, base: str) -> DataFrame:
    return views.publish_transaction_views(spark, table_path(base, "txn_store"))


def _fresh(spark: SparkSession, name: str) -> str:
    return work_path(spark, name, uuid.uuid4().hex)


def layout_transactions_by_date(spark: SparkSession, base: str) -> DataFrame:
    path = _fresh(spark, "by_date")
    tables.write_by_date(_txn(spark, base), path)
    return tables.read_layout(spark, path)


def layout_transactions_by_date_status(spark: SparkSession, base: str) -> DataFrame:
    path = _fresh(spark, "by_date_status")
    tables.write_by_date(_txn(spark, base), path, sort_by_status=True)
    return tables.read_layout(spark, path)


def transactions_in_date_range(spark: SparkSession, base: str, start: str = "2026-04-01", end: str = "2026-04-07") -> DataFrame:
    """Rows of some days from the stored transactions laid out by day, which is done once for each state of their files."""
    files = list_files(spark, table_path(base, "txn_store"))
    state = files.agg(F.hex(F.bit_xor(F.xxhash64("path", "size_bytes", "modified_at")))).first()[0]
    name = f"paylake_by_date_{state}"
    if not spark.catalog.tableExists(name):
        transaction_table.create(spark, name, _txn(spark, base), _fresh(spark, "by_date"))
    day = F.col(transaction_table.DAY)
    return spark.table(name).filter(day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(*tables.TXN_COLUMNS)


# Streams: each runs to the end of the available input, then returns its current result.


def _stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    schema = read_table(spark, base, name).schema
    return sinks.table_stream(spark, base, name, schema)


def stream_daily_transaction_summary(spark: SparkSession, base: str) -> DataFrame:
    root = _fresh(spark, "stream_daily_summary")
    query = stream_txn.start_daily_summary(_stream(spark, base, "txn_store"), root + "/state", root + "/checkpoint")
    sinks.run_to_end(query)
    return stream_txn.current_daily_summary(spark, root + "/state")


def stream_repeat_failure_alerts(spark: SparkSession, base: str) -> DataFrame:
    root = _fresh(spark, "stream_failure_alerts")
    query = stream_txn.start_repeat_failure_alerts(_stream(spark, base, "txn_store"), root + "/state", root + "/checkpoint")
    sinks.run_to_end(query)
    return stream_txn.current_repeat_failure_alerts(spark, root + "/state")


def stream_hourly_error_metrics(spark: SparkSession, base: str) -> DataFrame:
    root = _fresh(spark, "stream_hourly_errors")
    lines = _stream(spark, base, "request_log_lines")
    for query in stream_logs.start_log_rollup(lines, root + "/state", root + "/rejects", root + "/checkpoint"):
        sinks.run_to_end(query)
    return stream_logs.current_hourly_error_metrics(spark, root + "/state")


def stream_malformed_log_lines(spark: SparkSession, base: str) -> DataFrame:
    root = _fresh(spark, "stream_quarantine")
    query = stream_logs.start_malformed_log_lines(_stream(spark, base, "request_log_lines"), root + "/quarantine", root + "/checkpoint")
    sinks.run_to_end(query)
    return spark.read.parquet(root + "/quarantine")


def stream_load_transactions(spark: SparkSession, base: str) -> DataFrame:
    root = _fresh(spark, "stream_load")
    query = stream_load.start_stream_load(
        spark,
        _stream(spark, base, "txn_landing"),
        lambda: read_table(spark, base, "batch_manifest"),
        lambda: read_table(spark, base, "file_listing"),
        root + "/table",
        root + "/outcomes",
        root + "/checkpoint",
        already_stored=_txn(spark, base),
    )
    sinks.run_to_end(query)
    return stream_load.loaded_rows(spark, root + "/table")
