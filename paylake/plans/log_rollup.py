"""A stored hourly error rollup that grows as log files land.

The store keeps sums and counts instead of means, so what new files add can be
merged with what is there. A fold writes the new state of the hours that its
files touch and leaves all other hours alone. It counts from the moment its
files appear in the ledger, which happens in one step; a fold that stopped
earlier leaves rows that nobody reads, and running it again counts each file
once.

One fold runs at a time. The store is a folder with ``hours`` (``timestamp,
endpoint``, sums, ``fold``) and ``ledger`` (``file_name, fold, number``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.parse import floor_hour
from paylake.operators import logs
from paylake.plans.tables import read_if_exists
from paylake.session import cut_lineage, prepare, work_path
from paylake.sources.files import list_files
from paylake.sources.log_archives import archive_lines, read_archives

#: Most new files whose names are broadcast to pick their lines, at about 100 bytes each.
MAX_BROADCAST_FILES = 500_000
_SUMS = ("lines", "size_sum", "size_count", "time_sum", "time_count")
HOURS = (
    "timestamp timestamp_ntz, endpoint string, lines bigint, size_sum double, size_count bigint, "
    "time_sum double, time_count bigint, fold string"
)
LEDGER = "file_name string, fold string, number bigint"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    found = read_if_exists(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def folded_files(spark: SparkSession, store: str) -> DataFrame:
    """The files that count in the store: ``file_name, fold, number``."""
    return _read(spark, store + "/ledger", LEDGER)


def error_sums(records: DataFrame, min_status: int = 500) -> DataFrame:
    """Server errors per hour and endpoint as counts and sums that can be added up."""
    return (
        records.filter(logs.server_error(min_status))
        .groupBy(floor_hour("timestamp").alias("timestamp"), "endpoint")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("size_bytes"), F.lit(0.0)).alias("size_sum"),
            F.count("size_bytes").alias("size_count"),
            F.coalesce(F.sum("response_time_ms"), F.lit(0.0)).alias("time_sum"),
            F.count("response_time_ms").alias("time_count"),
        )
    )


def _newest(spark: SparkSession, store: str) -> DataFrame:
    """Each hour as the last finished fold that touched it left it."""
    finished = folded_files(spark, store).select("fold", "number").distinct()
    hours = _read(spark, store + "/hours", HOURS).join(finished, "fold")
    last = F.max("number").over(Window.partitionBy("timestamp"))
    return hours.withColumn("_last", last).filter("number = _last").drop("_last")


def _finish(files: DataFrame, store: str, fold: str, number: int) -> None:
    """Enter a fold's files into the ledger: as one file, so that all their names appear at once."""
    entry = files.select("file_name", F.lit(fold).alias("fold"), F.lit(number).cast("bigint").alias("number"))
    entry.coalesce(1).write.mode("append").parquet(store + "/ledger")


def fold_log_lines(spark: SparkSession, lines: DataFrame, store: str, files: DataFrame | None = None, min_status: int = 500) -> int | None:
    """Fold log lines into the rollup at ``store``; return the fold's number, or None if no file is new.

    Lines of files in the ledger are ignored. ``files`` names the files that
    the lines come from, which matters for files without lines; they are
    looked up in ``lines`` otherwise.
    """
    prepare(spark)
    ledger = folded_files(spark, store)
    new = cut_lineage((lines if files is None else files).select("file_name").distinct().join(ledger, "file_name", "left_anti"))
    count = new.count()
    if not count:
        return None
    records = logs.log_records(lines.join(F.broadcast(new) if count <= MAX_BROADCAST_FILES else new, "file_name", "left_semi"), logs.ROLLUP_COLUMNS)
    added = cut_lineage(error_sums(records, min_status))
    touched = added.select(F.col("timestamp").alias("hour")).distinct()
    stored = _newest(spark, store).join(touched, F.col("timestamp").eqNullSafe(F.col("hour")), "left_semi")
    merged = stored.select(*added.columns).unionByName(added).groupBy("timestamp", "endpoint").agg(*(F.sum(c).alias(c) for c in _SUMS))

    fold, number = uuid.uuid4().hex, (ledger.agg(F.max("number")).first()[0] or 0) + 1
    merged.withColumn("fold", F.lit(fold)).write.mode("append").parquet(store + "/hours")
    _finish(new, store, fold, number)
    return number


def fold_log_location(spark: SparkSession, location: str, store: str, refused_path: str | None = None) -> int | None:
    """Fold the gzip log files below ``location`` that the ledger lacks; only those are read.

    Damaged files are listed at ``refused_path`` (``path, reason``) and stay out
    of the ledger, so they count once a sound copy has replaced them.
    """
    prepare(spark)
    listed = list_files(spark, location).select(F.col("path").alias("file_name"))
    # Spark holds the names of all files it reads in the same place.
    paths = [row.file_name for row in listed.join(folded_files(spark, store), "file_name", "left_anti").collect()]
    if not paths:
        return None
    unpacked = work_path(spark, "log_archives", uuid.uuid4().hex)
    archive_lines(read_archives(spark, paths)).write.parquet(unpacked)
    lines = spark.read.parquet(unpacked)
    refused = lines.filter("refused is not null").select("file_name", F.col("refused").alias("reason"))
    if refused_path:
        refused.withColumnRenamed("file_name", "path").write.mode("overwrite").parquet(refused_path)
    sound = spark.createDataFrame([(path,) for path in paths], "file_name string").join(refused, "file_name", "left_anti")
    return fold_log_lines(spark, lines.filter("refused is null"), store, sound)


def stored_error_metrics(spark: SparkSession, store: str) -> DataFrame:
    """The rollup: ``timestamp, endpoint, count, avg_size_bytes, avg_response_time_ms`` and the ``number`` of each hour's last fold."""
    return _newest(spark, store).select(
        "timestamp",
        "endpoint",
        F.col("lines").alias("count"),
        F.try_divide("size_sum", "size_count").alias("avg_size_bytes"),
        F.try_divide("time_sum", "time_count").alias("avg_response_time_ms"),
        "number",
    )
