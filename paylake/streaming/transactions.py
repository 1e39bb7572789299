"""Streaming reports over stored transactions as they arrive.

Both jobs keep their running state in Spark's state store under a
checkpoint folder, so a restart resumes from the last committed offsets and
counts every row once; changed groups go to an idempotent change sink (see
:mod:`paylake.streaming.sinks`). There is no watermark: a late row must still
update its day, so state is kept for every group, in RocksDB (see
:func:`paylake.streaming.sinks.keep_state_in_rocksdb`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylake.functions.parse import to_day
from paylake.streaming.sinks import COMPACT_EVERY, keep_state_in_rocksdb, latest_by_key, write_batch_changes

SUMMARY_KEYS = ["transaction_date", "status", "user_id"]
ALERT_KEYS = ["as_of_date", "user_id"]


def start_daily_summary(
    txn: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep per (day, status, user) counts and sums current in ``sink_path``.

    Distinct users cannot be counted by one streaming aggregate, so state is
    kept one level finer, per user; :func:`current_daily_summary` folds it
    into the per-day report.
    """
    keep_state_in_rocksdb(txn.sparkSession)
    per_user = txn.groupBy(to_day("ts").alias("transaction_date"), "status", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    writer = (
        per_user.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch_changes(sink_path, SUMMARY_KEYS, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_daily_summary(spark: SparkSession, sink_path: str) -> DataFrame:
    """The daily per-status summary as of the last committed micro-batch."""
    per_user = latest_by_key(spark, sink_path, SUMMARY_KEYS)
    out = per_user.groupBy("transaction_date", "status").agg(
        F.sum("n").alias("transaction_count"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        F.count(F.lit(1)).alias("unique_users"),
    )
    avg = (F.col("total_amount") / F.col("transaction_count").cast("decimal(20,0)")).cast("decimal(14,6)")
    return out.select(
        "transaction_date", "status", "transaction_count", "total_amount", avg.alias("avg_amount"), "unique_users"
    ).orderBy(F.col("transaction_date").desc_nulls_first(), F.col("status").asc_nulls_last())


def start_repeat_failure_alerts(
    txn: DataFrame,
    sink_path: str,
    checkpoint: str,
    status: str = "failed",
    days: int = 7,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep, per as-of date and user, the failures of the trailing ``days + 1`` dates.

    Each failure is credited to the ``days + 1`` dates whose window covers
    it; every row also marks its own date as one that has rows. The mark
    carries a NULL user and no failures, so it adds one group per date
    rather than one per user and date, and merges harmlessly with failures
    of rows without a user. A late row updates exactly the dates it belongs
    to.
    """
    keep_state_in_rocksdb(txn.sparkSession)
    timed = txn.filter(F.col("ts").isNotNull())
    no_user = F.lit(None).cast(txn.schema["user_id"].dataType)
    marks = timed.select(to_day("ts").alias("as_of_date"), no_user.alias("user_id"), F.lit(0).alias("f"), F.lit(1).alias("seen"))
    fails = timed.filter(F.col("status") == status).select(
        F.explode(F.sequence(to_day("ts"), F.date_add(to_day("ts"), days))).alias("as_of_date"),
        "user_id",
        F.lit(1).alias("f"),
        F.lit(0).alias("seen"),
    )
    counts = marks.unionByName(fails).groupBy(*ALERT_KEYS).agg(
        F.sum("f").alias("failed_transactions"), F.sum("seen").alias("rows_on_date")
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch_changes(sink_path, ALERT_KEYS, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_repeat_failure_alerts(spark: SparkSession, sink_path: str, more_than: int = 3) -> DataFrame:
    """Users over the failure limit on every date that has rows."""
    latest = latest_by_key(spark, sink_path, ALERT_KEYS)
    dates = latest.filter(F.col("rows_on_date") > 0).select("as_of_date").distinct()
    alerts = latest.filter(F.col("failed_transactions") > more_than)
    return alerts.join(dates, "as_of_date", "left_semi").select(
        "as_of_date", "user_id", F.col("failed_transactions").cast("bigint").alias("failed_transactions")
    )
