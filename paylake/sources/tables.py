"""Readers for the Parquet tables the jobs start from.

Tables live as ``<base>/<name>.parquet``. Line tables (landed CSV rows and
request log lines) may hold exact copies of a row; a line is identified by
``(file_name, line_no)`` and :func:`distinct_lines` keeps one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paylake.session import prepare

LINE_KEY = ("file_name", "line_no")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a table folder, on a session set up for the jobs."""
    prepare(spark)
    return spark.read.parquet(table_path(base, name))


def _groupable(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return False
    if isinstance(dtype, T.ArrayType):
        return _groupable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_groupable(f.dataType) for f in dtype.fields)
    return True


def distinct_lines(df: DataFrame, key: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """One row per line key.

    Copies are exact, so any survivor is right. When every column can be a
    grouping key, whole rows are de-duplicated: a hash aggregate with no
    aggregation buffer drops local copies before the shuffle, and the
    shuffle hashes whole rows, so even a single huge file spreads over all
    reducers. Rows holding maps or variants fall back to keeping one row per
    ``key``, which Spark plans as a sort-based aggregate.
    """
    if all(_groupable(f.dataType) for f in df.schema.fields):
        return df.distinct()
    return df.dropDuplicates(list(key))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer tasks than cores.

    Decoding text is CPU-bound; a table stored in a handful of large files
    would otherwise be parsed by a handful of tasks. Large inputs already
    scan as many splits and are passed through unchanged, with no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
