"""The transactions as a named table, stored by day, that readers only ever see whole.

The name is a view of a Parquet table. A change to stored rows writes a
complete new table beside the old one; replacing the view is the one step in
which readers pass from the old rows to the new. A job that stops earlier
leaves the name as it was, and can simply run again. One writer runs at a time.

With ``buckets``, rows are also dealt by ``order_id``. A load then finds the
orders that are new without shuffling the stored ones. Each day has a file per
bucket, so choose about as many buckets as a day's rows fill well.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators import amendments as amend
from paylake.operators.ingest import exclude_stored
from paylake.operators.transactions import daily_transaction_summary
from paylake.plans.tables import read_if_exists, with_day
from paylake.session import cut_lineage, prepare

DAY = "transaction_date"
_TABLE, _FOLDER, _BUCKETS = "paylake.table", "paylake.folder", "paylake.buckets"


def _dealt(rows: DataFrame, buckets: int) -> DataFrame:
    """Rows with their day, in the tasks that write the fewest files."""
    rows = with_day(rows)
    return rows.repartition(buckets, "order_id") if buckets else rows.hint("rebalance", DAY)


def create(spark: SparkSession, name: str, rows: DataFrame, folder: str, buckets: int = 0) -> None:
    """Make ``name`` read exactly ``rows``, stored in a new table below ``folder``."""
    prepare(spark)
    table = f"{name}_{uuid.uuid4().hex}"
    writer = _dealt(rows, buckets).write.partitionBy(DAY).option("path", f"{folder}/{table}")
    (writer.bucketBy(buckets, "order_id") if buckets else writer).saveAsTable(table)
    properties = f"'{_TABLE}' = '{table}', '{_FOLDER}' = '{folder}', '{_BUCKETS}' = '{buckets}'"
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({properties}) AS SELECT * FROM {table}")


def _properties(spark: SparkSession, name: str) -> tuple[str, str, int]:
    found = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return found[_TABLE], found[_FOLDER], int(found[_BUCKETS])


def insert_absent(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Append the rows whose order the table lacks and return them; ``rows`` hold an order once."""
    prepare(spark)
    table, _, buckets = _properties(spark, name)
    new = cut_lineage(exclude_stored(rows, spark.table(name)))
    _dealt(new, buckets).write.insertInto(table)
    return new


def apply_amendments(spark: SparkSession, name: str, changes: DataFrame, rejects_path: str) -> None:
    """Amend stored orders as one change; rejected amendments and the rule they break go to ``rejects_path``."""
    prepare(spark)
    _, folder, buckets = _properties(spark, name)
    store = spark.table(name)
    amend.rejected_amendments(changes, store).write.mode("overwrite").parquet(rejects_path)
    create(spark, name, amend.apply_transaction_amendments(store, changes), folder, buckets)


def on_days(store: DataFrame, days: Collection[dt.date | None]) -> DataFrame:
    """The rows of some days, None for rows without a time; other days' files aren't read."""
    dated = [day for day in days if day is not None]
    wanted = F.col(DAY).isin(dated) if dated else F.lit(False)
    return store.filter(wanted | F.col(DAY).isNull() if None in days else wanted)


def refresh_summary(spark: SparkSession, name: str, summary_path: str, inserted: DataFrame) -> None:
    """Bring the stored daily summary up to date after ``inserted`` rows joined the table.

    Only their days are read and rewritten; the first call summarises the
    whole table. Calling it again gives the same summary.
    """
    prepare(spark)
    store, days = spark.table(name), None
    if read_if_exists(spark, summary_path) is not None:
        # There are fewer days than a driver can hold, however large the load.
        days = [row[0] for row in with_day(inserted).select(DAY).distinct().collect()]
    summary = daily_transaction_summary(store if days is None else on_days(store, days))
    writer = summary.write.mode("overwrite").option("partitionOverwriteMode", "static" if days is None else "dynamic")
    writer.partitionBy(DAY).parquet(summary_path)
