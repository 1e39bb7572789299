"""Readers for raw log files and for the listing of a landing folder.

Log lines come as ``file_name, line_no, line``, like those of the line table, so
every operator works on either.

Line numbers come from the scan order. How Spark cuts files into splits depends
on the cores it has at the time, so the lines are first stored together with
their split and place. A file may be read in several splits; each split is numbered by the task reading it and a small per-split
summary gives the number of lines before it, so one huge file is numbered by
many tasks instead of one and no line is shuffled for its number.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.session import cut_lineage, prepare, work_path

# Largest split table joined as a broadcast: about 100 bytes a row, so at most ~100 MB.
MAX_BROADCAST_SPLITS = 1_000_000


def _number_lines(df: DataFrame, first_line: int) -> DataFrame:
    """Add ``line_no`` to rows tagged with ``file_name``, ``_split`` and scan order ``_pos``.

    A split is read by one task, so its rows carry consecutive ``_pos``
    values: a row's place in its split is ``_pos`` minus the split's first
    ``_pos``. One small aggregate gives each split its line count and first
    ``_pos``, a window over a file's splits turns counts into offsets, and
    the split table is materialised in the shared checkpoint folder. The
    lines themselves are never shuffled: the split table is joined to them
    as a broadcast when its row count, known exactly, is at most
    ``MAX_BROADCAST_SPLITS``, and by an ordinary join otherwise.
    """
    spark, path = df.sparkSession, work_path(df.sparkSession, "lines", uuid.uuid4().hex)
    df.write.parquet(path)
    df = spark.read.parquet(path)
    splits = df.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first_pos"))
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut_lineage(
        splits.select("file_name", "_split", "_first_pos", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    numbered = df.join(offsets, ["file_name", "_split"])
    line_no = (F.col("_offset") + (F.col("_pos") - F.col("_first_pos")) + first_line).cast("bigint")
    return numbered.withColumn("line_no", line_no).drop("_split", "_pos", "_first_pos", "_offset")


def read_log_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Gzip (or plain) JSON-lines files as ``file_name, line_no, line``; blank lines are kept."""
    prepare(spark)
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    return _number_lines(raw, first_line=1).select("file_name", "line_no", "line")


def list_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Files under ``root`` as ``path, size_bytes, modified_at``; contents are not read."""
    prepare(spark)
    found = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .load(root)
    )
    return found.select(
        F.col("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
