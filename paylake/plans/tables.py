"""The stored transactions table: fixed schema, creation, status and layouts.

The table is a Parquet dataset at a path. Parquet enforces no key, range or
length rule, so the loaders check those before writing (see
:mod:`paylake.operators.landing`).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.functions.parse import to_day
from paylake.session import prepare

TXN_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)
TXN_COLUMNS = tuple(f.name for f in TXN_SCHEMA.fields)
LAYOUT_SCHEMA = T.StructType([*TXN_SCHEMA.fields, T.StructField("transaction_date", T.DateType())])


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing is there."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        df.schema
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def ensure_table(spark: SparkSession, path: str, schema: T.StructType = TXN_SCHEMA) -> DataFrame:
    """Create an empty dataset with ``schema`` at ``path`` unless one exists; return it."""
    prepare(spark)
    existing = read_if_exists(spark, path)
    if existing is not None:
        return existing
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def table_status(spark: SparkSession, path: str) -> DataFrame:
    """One row: ``absent`` (row_count NULL), ``empty`` (0) or ``populated`` with the count."""
    prepare(spark)
    df = read_if_exists(spark, path)
    if df is None:
        return spark.createDataFrame([("absent", None)], "state string, row_count bigint")
    n = F.count(F.lit(1))
    return df.agg(F.when(n == 0, "empty").otherwise("populated").alias("state"), n.alias("row_count"))


def with_day(txn: DataFrame) -> DataFrame:
    """The table's columns and the calendar date of ``ts`` as ``transaction_date``."""
    return txn.select(*TXN_COLUMNS, to_day("ts").alias("transaction_date"))


def write_by_date(txn: DataFrame, path: str, sort_by_status: bool = False) -> None:
    """Write the rows partitioned by ``transaction_date`` (calendar date of ``ts``).

    The ``rebalance`` hint lets adaptive execution split a very busy day
    over several tasks (several files in its folder) and merge quiet days,
    instead of one task per day. With ``sort_by_status`` rows inside each
    file are ordered by status, so Parquet row-group statistics let a
    day-and-status read skip most of a day. Status stays a data column, so
    NULL and empty text survive unchanged.
    """
    out = with_day(txn).hint("rebalance", "transaction_date")
    if sort_by_status:
        out = out.sortWithinPartitions("transaction_date", "status")
    out.write.mode("overwrite").partitionBy("transaction_date").parquet(path)


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read a date-partitioned layout with its declared schema."""
    return spark.read.schema(LAYOUT_SCHEMA).parquet(path)


def read_date_range(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Rows whose date lies in ``[start, end]``; only those day folders are listed and read."""
    day = F.col("transaction_date")
    rows = read_layout(spark, path).filter((day >= F.lit(start).cast("date")) & (day <= F.lit(end).cast("date")))
    return rows.select(*TXN_COLUMNS)
