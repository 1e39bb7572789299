"""Jobs that write: the transaction load and the hourly log rollup.

Each job validates and computes everything first, cuts the lineage with a
reliable checkpoint in the shared checkpoint folder (so the rows validated
are the rows written, and a lost executor does not force a recompute from
raw input), then writes. Only counts come back to the driver.
"""

from __future__ import annotations

import re
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.parse import to_day
from paylake.operators import ingest, landing
from paylake.operators import logs as logops
from paylake.operators.transactions import anomaly_changes, daily_counts, daily_transaction_summary
from paylake.plans.tables import TXN_COLUMNS, ensure_table
from paylake.session import cut_lineage, prepare, work_path
from paylake.sources.files import list_files
from paylake.sources.log_archives import archive_lines, read_archives
from paylake.sources.transaction_files import LEAST_BYTES, file_records

SUMMARY_COLUMNS = ("transaction_date", "status", "transaction_count", "total_amount", "avg_amount", "unique_users")


def _checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    return cut_lineage(df)


def load_transactions(
    spark: SparkSession,
    manifest: DataFrame,
    listing: DataFrame,
    landed: DataFrame,
    table_path: str,
    outcomes_path: str | None = None,
    quarantine_path: str | None = None,
    amount_rule: bool = True,
) -> dict:
    """Load accepted batches into the table at ``table_path``; return counts.

    Creates the table if absent, checks every line of every batch before any
    write, refuses a batch whole on any violation and appends only the first
    line of each order id that is not already stored. Running it again, or
    after a stop part-way through the append, inserts nothing twice because
    stored ids are always excluded. Per-batch outcomes and the quarantined
    lines go to ``outcomes_path`` and ``quarantine_path`` when given.
    """
    prepare(spark)
    store = ensure_table(spark, table_path)
    # The distinct landed lines feed the verdicts, the candidate rows and the quarantine;
    # they are kept on executor disk so the landing is read and shuffled once.
    lines = landing.raw_lines(landed).persist(StorageLevel.DISK_ONLY)
    verdicts = _checkpointed(spark, ingest.outcomes_of_lines(manifest, listing, lines, amount_rule))
    if quarantine_path:
        landing.violations_of_lines(lines, amount_rule).write.mode("overwrite").parquet(quarantine_path)
    counts = _append_accepted(spark, verdicts, lines, store, table_path, outcomes_path)
    lines.unpersist()
    return counts


def _append_accepted(
    spark: SparkSession, verdicts: DataFrame, lines: DataFrame, store: DataFrame, table_path: str, outcomes_path: str | None
) -> dict:
    """Append the first line of each order id of accepted files that ``store`` doesn't hold."""
    candidates = _checkpointed(spark, ingest.first_rows_of_lines(verdicts, lines))
    # The candidates are materialised, so their count is exact: a bounded id list is
    # broadcast to filter the store where it is read, beyond that an ordinary anti join.
    small = candidates.count() <= ingest.MAX_BROADCAST_IDS
    new_rows = _checkpointed(spark, ingest.exclude_stored(candidates, store, broadcast_ids=small))
    per_batch = new_rows.groupBy(F.col("file_name").alias("path")).agg(F.count(F.lit(1)).alias("_inserted"))
    outcomes = _checkpointed(
        spark,
        verdicts.join(per_batch, "path", "left").withColumn(
            "rows_inserted", F.coalesce(F.col("_inserted"), F.lit(0)).cast("bigint")
        ).drop("_inserted"),
    )
    if outcomes_path:
        outcomes.write.mode("overwrite").parquet(outcomes_path)
    new_rows.select(*TXN_COLUMNS).write.mode("append").parquet(table_path)
    totals = outcomes.agg(
        F.sum("rows_inserted").alias("rows_inserted"),
        F.count_if(F.col("outcome") == "loaded").alias("batches_loaded"),
        F.count_if(F.col("outcome") == "refused").alias("batches_refused"),
    ).first()
    return {
        "rows_inserted": int(totals["rows_inserted"] or 0),
        "batches_loaded": int(totals["batches_loaded"] or 0),
        "batches_refused": int(totals["batches_refused"] or 0),
    }


def load_landing(spark: SparkSession, manifest_path: str, landing_path: str, table_path: str, **outputs: str) -> dict:
    """:func:`load_transactions` from locations.

    ``manifest_path`` is a Parquet table whose paths are relative to the folder
    ``landing_path``. A file that isn't complete CSV counts as one invalid line.
    """
    prepare(spark)
    root = re.sub(r"^\w[\w+.-]*:/*", "/", landing_path.rstrip("/")) + "/"
    listing = list_files(spark, landing_path).withColumn("path", F.substring_index("path", root, -1))
    records = stored_file_records(spark, read_archives(spark, landing_path), least_bytes=0)
    records = records.withColumn("file_name", F.substring_index("file_name", root, -1))
    return load_transactions(spark, spark.read.parquet(manifest_path), listing, records, table_path, **outputs)


def stored_file_records(spark: SparkSession, files: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """The records of CSV files given as ``path, content``, parsed once into the shared work folder."""
    path = work_path(spark, "transaction_files", uuid.uuid4().hex)
    file_records(files, least_bytes).write.parquet(path)
    return spark.read.parquet(path)


def load_transaction_files(spark: SparkSession, location: str, table_path: str, outcomes_path: str | None = None) -> dict:
    """Load the CSV files below ``location`` into the table at ``table_path``; return counts.

    Every record of every file is checked before any write, and an unusable or
    invalid file is refused whole; its reason goes to ``outcomes_path``. Orders
    that the table holds are skipped, so a rerun inserts nothing twice.
    """
    return load_files(spark, read_archives(spark, location), table_path, outcomes_path)


def load_files(spark: SparkSession, files: DataFrame, table_path: str, outcomes_path: str | None = None) -> dict:
    """:func:`load_transaction_files` for files given as ``path, content``."""
    prepare(spark)
    store = ensure_table(spark, table_path)
    records = stored_file_records(spark, files)
    verdicts = _checkpointed(spark, ingest.file_outcomes(files, records))
    return _append_accepted(spark, verdicts, records, store, table_path, outcomes_path)


def load_files_and_compare_flags(spark: SparkSession, files: DataFrame, table_path: str, changes_path: str, outcomes_path: str | None = None) -> dict:
    """:func:`load_files`, then write the daily anomaly flags that the new rows changed to ``changes_path``."""
    before = _checkpointed(spark, daily_counts(ensure_table(spark, table_path)))
    counts = load_files(spark, files, table_path, outcomes_path)
    after = daily_counts(spark.read.parquet(table_path))
    anomaly_changes(before, after).write.mode("overwrite").parquet(changes_path)
    return counts


def hourly_error_metrics(
    spark: SparkSession, lines: DataFrame, output_path: str, rejects_path: str | None = None, min_status: int = 500
) -> dict:
    """Roll server-error log lines up by hour and endpoint into Snappy Parquet.

    The output folder is overwritten, also when no line qualifies. Rejected
    lines are written to ``rejects_path`` (when given) and the job carries on.
    With rejects wanted, each line is decoded once: the decoded lines are
    kept on executor disk for the two writes, and blocks lost with an
    executor are decoded again from their input.
    """
    prepare(spark)
    triaged = None
    if rejects_path:
        triaged = logops.triage_lines(lines).persist(StorageLevel.DISK_ONLY)
        records = logops.records_of(triaged, logops.ROLLUP_COLUMNS)
    else:
        records = logops.log_records(lines, logops.ROLLUP_COLUMNS)
    metrics = logops.hourly_error_metrics(records, min_status)
    metrics.write.mode("overwrite").option("compression", "snappy").parquet(output_path)
    rejected = None
    if rejects_path:
        logops.rejects_of(triaged).write.mode("overwrite").option("compression", "snappy").parquet(rejects_path)
        triaged.unpersist()
        rejected = spark.read.parquet(rejects_path).count()
    return {"groups": spark.read.parquet(output_path).count(), "rejected_lines": rejected}


def roll_up_log_archives(spark: SparkSession, files: DataFrame, output_path: str, refused_path: str, rejects_path: str) -> dict:
    """Roll gzip log files, given as ``path, content``, up into hourly server-error metrics.

    Damaged files are listed at ``refused_path`` and unusable lines at
    ``rejects_path``; all other lines count. The unpacked lines are stored
    once in the shared work folder, so a lost executor unpacks only its own
    files again.
    """
    prepare(spark)
    unpacked = work_path(spark, "log_archives", uuid.uuid4().hex)
    archive_lines(files).write.parquet(unpacked)
    lines = spark.read.parquet(unpacked)
    refused = lines.filter(F.col("refused").isNotNull()).select(F.col("file_name").alias("path"), F.col("refused").alias("reason"))
    refused.write.mode("overwrite").parquet(refused_path)
    counts = hourly_error_metrics(spark, lines.filter(F.col("refused").isNull()), output_path, rejects_path)
    return counts | {"refused_files": spark.read.parquet(refused_path).count()}


def roll_up_log_location(spark: SparkSession, location: str, output_path: str, refused_path: str, rejects_path: str) -> dict:
    """:func:`roll_up_log_archives` for all files below ``location``."""
    return roll_up_log_archives(spark, read_archives(spark, location), output_path, refused_path, rejects_path)


def refreshed_summary(previous: DataFrame, table_after: DataFrame, inserted: DataFrame) -> DataFrame:
    """The daily summary after a load, recomputing only the days the load touched.

    Untouched days keep their previous rows; touched days (including the
    NULL day when a row without time was inserted) are summarised again from
    the table after the load.
    """
    touched = inserted.select(to_day("ts").alias("transaction_date")).distinct()
    day = F.col("transaction_date")
    on_day = table_after.withColumn("_day", to_day("ts"))
    hit = on_day.join(touched, on_day["_day"].eqNullSafe(touched["transaction_date"]), "left_semi").drop("_day")
    kept = previous.join(touched, previous["transaction_date"].eqNullSafe(touched["transaction_date"]), "left_anti")
    fresh = daily_transaction_summary(hit).select(*SUMMARY_COLUMNS)
    return kept.select(*SUMMARY_COLUMNS).unionByName(fresh).orderBy(day.desc_nulls_first(), F.col("status").asc_nulls_last())
