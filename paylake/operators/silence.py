"""Hours without any record, which reports that count existing rows never show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.parse import floor_hour


def active_hours(txn: DataFrame, records: DataFrame) -> DataFrame:
    """The clock hours with a record, per source: ``source, host, hour``.

    The transactions are one source (``transactions``, no host); each logging
    host, the second part of a log file's path, is another (``requests``).
    """
    paid = txn.select(F.lit("transactions").alias("source"), F.lit(None).cast("string").alias("host"), floor_hour("ts").alias("hour"))
    host = F.get(F.split("file_name", "/"), F.lit(1))
    asked = records.select(F.lit("requests").alias("source"), host.alias("host"), floor_hour("timestamp").alias("hour"))
    return paid.unionByName(asked).filter(F.col("hour").isNotNull()).distinct()


def silent_hours(hours: DataFrame) -> DataFrame:
    """The gaps between a source's active hours, each as long as possible.

    A source that fell silent for good has an ``ongoing`` gap up to the last
    hour in which any source was active. ``hours`` (see :func:`active_hours`)
    is read twice, so store it first if it is costly to compute.
    """
    an_hour = F.expr("interval 1 hour")
    following = F.lead("hour").over(Window.partitionBy("source", "host").orderBy("hour"))
    gaps = hours.withColumn("_next", following).select(
        "source",
        "host",
        (F.col("hour") + an_hour).alias("silence_start"),
        F.coalesce(F.col("_next") - an_hour, hours.select(F.max("hour")).scalar()).alias("silence_end"),
        F.col("_next").isNull().alias("ongoing"),
    )
    length = F.timestamp_diff("HOUR", F.col("silence_start"), F.col("silence_end")) + 1
    gaps = gaps.filter(F.col("silence_start") <= F.col("silence_end"))
    return gaps.select("source", "host", "silence_start", "silence_end", length.alias("hours"), "ongoing")
