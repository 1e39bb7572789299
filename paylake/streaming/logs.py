"""Streaming log rollup and quarantine.

Server errors and unusable lines are de-duplicated on ``(file_name, line_no)``
by Spark's streaming deduplication. Its state holds only the keys of lines that
a job keeps, not of all lines, and a copy that arrives in a later micro-batch is
still dropped. There is no watermark: copies and late
lines may come at any time and every late line must still update its hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylake.functions.json_lines import decode_lines, select_where
from paylake.functions.parse import floor_hour, parse_log_timestamp
from paylake.operators.logs import server_error
from paylake.sources.tables import LINE_KEY
from paylake.streaming.sinks import COMPACT_EVERY, keep_state_in_rocksdb, latest_by_key, write_batch_changes

METRIC_KEYS = ["timestamp", "endpoint"]


def _decoded_stream(lines: DataFrame) -> DataFrame:
    keep_state_in_rocksdb(lines.sparkSession)
    return decode_lines(lines.select("file_name", "line_no", "line"))


def start_hourly_error_metrics(
    lines: DataFrame,
    sink_path: str,
    checkpoint: str,
    min_status: int = 500,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep count and measure sums per hour and endpoint of server errors current."""
    d = F.col("_d")
    records = select_where(
        _decoded_stream(lines),
        d["ok"],
        *map(F.col, LINE_KEY),
        parse_log_timestamp(d["timestamp_text"]).alias("timestamp"),
        d["endpoint"].alias("endpoint"),
        d["status_code"].alias("status_code"),
        d["size_bytes"].alias("size_bytes"),
        d["response_time_ms"].alias("response_time_ms"),
    )
    sums = (
        records.filter(server_error(min_status))
        .dropDuplicates(list(LINE_KEY))
        .groupBy(floor_hour("timestamp").alias("timestamp"), "endpoint")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sum("size_bytes").alias("size_sum"),
            F.count("size_bytes").alias("size_n"),
            F.sum("response_time_ms").alias("rt_sum"),
            F.count("response_time_ms").alias("rt_n"),
        )
    )
    writer = (
        sums.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch_changes(sink_path, METRIC_KEYS, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_hourly_error_metrics(spark: SparkSession, sink_path: str) -> DataFrame:
    """Hourly server-error metrics as of the last committed micro-batch."""
    latest = latest_by_key(spark, sink_path, METRIC_KEYS)
    return latest.select(
        "timestamp",
        "endpoint",
        "count",
        (F.col("size_sum") / F.col("size_n")).alias("avg_size_bytes"),
        (F.col("rt_sum") / F.col("rt_n")).alias("avg_response_time_ms"),
    )


def start_malformed_log_lines(lines: DataFrame, quarantine_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every unusable line, once, to a Parquet quarantine.

    The file sink commits each micro-batch through its own log in the
    checkpoint, so a restart writes no line twice.
    """
    d = F.col("_d")
    rejected = select_where(
        _decoded_stream(lines), ~d["ok"], F.col("file_name"), F.col("line_no"), F.col("line"), d["reason"].alias("reason")
    ).dropDuplicates(list(LINE_KEY))
    writer = (
        rejected.writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_log_rollup(
    lines: DataFrame,
    metrics_path: str,
    rejects_path: str,
    checkpoint_root: str,
    min_status: int = 500,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the hourly rollup and the quarantine of unusable lines over one line stream.

    Each query keeps its own checkpoint below ``checkpoint_root``, so either
    can be restarted alone; together every arriving line lands either in
    the metrics (when usable) or in the rejects sink.
    """
    return [
        start_hourly_error_metrics(lines, metrics_path, checkpoint_root + "/metrics", min_status, available_now),
        start_malformed_log_lines(lines, rejects_path, checkpoint_root + "/rejects", available_now),
    ]
