"""Session settings every job relies on.

Times in this project carry no zone, and day or hour boundaries must not move
with the machine's zone, so jobs run with the session zone set to UTC.
Lineage cuts and work tables go under the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and keep adaptive execution on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # valid JSON; the last one counts
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``, else the context's checkpoint folder.
    When neither is set, a folder below the warehouse, which executors share
    as well.
    """
    value = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    )
    return value.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder for tables a job writes for itself."""
    return "/".join([shared_dir(spark), "paylake", *parts])


def cut_lineage(df):
    """Checkpoint ``df`` eagerly into the shared checkpoint folder and return the copy.

    The context's checkpoint folder is set from ``spark.checkpoint.dir`` when
    it is not set yet; a lost executor then re-reads the copy instead of
    recomputing the whole plan.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession) + "/paylake-checkpoints")
    return df.checkpoint(eager=True)
