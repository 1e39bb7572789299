"""Every version of each stored order, so that any past state of the table can be read again.

The history has a name, a view of a Parquet table. Recording amendments writes
a complete new table and then lets the name read it, in one step. Recording the
same amendments again gives the same versions, and one that arrives late takes
its place between those already there.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.operators.amendments import accepted_amendments
from paylake.plans.tables import TXN_COLUMNS
from paylake.session import prepare

VERSION_COLUMNS = ("order_id", "version", "user_id", "amount", "ts", "status", "valid_from", "valid_to")


def transaction_versions(store: DataFrame, amendments: DataFrame) -> DataFrame:
    """One row per version of an order, valid from ``valid_from`` until just before ``valid_to``.

    The stored row is version 1, valid since ever. Accepted amendments of an
    order with the same time are one change, which gives a version only if it
    alters the amount or the status. Orders without amendments, by far the most,
    aren't shuffled as long as the amended ids are few enough to broadcast.
    """

    def last_set(value: str):
        return F.max(F.when(F.col(value).isNotNull(), F.struct("amendment_id", value)))[value]

    changes = accepted_amendments(amendments).groupBy("order_id", F.col("requested_at").alias("valid_from")).agg(
        last_set("new_amount").cast("decimal(10,2)").alias("amount"), last_set("new_status").alias("status")
    )
    amended = changes.select("order_id").distinct()
    stored = store.select(*TXN_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(True).alias("_stored"))
    states = stored.join(amended, "order_id", "left_semi").unionByName(changes, allowMissingColumns=True)

    in_order = Window.partitionBy("order_id").orderBy(F.col("_stored").desc_nulls_last(), "valid_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = states.select(
        "order_id",
        "valid_from",
        "_stored",
        F.first("_stored").over(so_far).alias("_known"),
        *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("user_id", "amount", "ts", "status")),
    ).filter("_known")
    value = F.struct("amount", "status")
    states = states.withColumn("_new", F.col("_stored").isNotNull() | ~value.eqNullSafe(F.lag(value).over(in_order))).filter("_new")
    versions = states.withColumns(
        {"version": F.row_number().over(in_order), "valid_to": F.lead("valid_from").over(in_order)}
    )
    untouched = store.join(amended, "order_id", "left_anti").select(
        *TXN_COLUMNS, F.lit(1).alias("version"), *(F.lit(None).cast("timestamp_ntz").alias(c) for c in ("valid_from", "valid_to"))
    )
    return versions.select(*VERSION_COLUMNS).unionByName(untouched)


def record_versions(spark: SparkSession, name: str, store: DataFrame, amendments: DataFrame, folder: str) -> None:
    """Make ``name`` read the versions of all orders, stored in a new table below ``folder``.

    ``store`` is the table before any amendment and ``amendments`` are all of them so far.
    """
    prepare(spark)
    table = f"{name}_{uuid.uuid4().hex}"
    transaction_versions(store, amendments).write.option("path", f"{folder}/{table}").saveAsTable(table)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")


def as_of(versions: DataFrame, moment: dt.datetime | None = None) -> DataFrame:
    """The transactions table as it stood at ``moment``, or as it stands now."""
    if moment is None:
        return versions.filter("valid_to is null").select(*TXN_COLUMNS)
    at = F.lit(moment.isoformat()).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return versions.filter(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*TXN_COLUMNS)
