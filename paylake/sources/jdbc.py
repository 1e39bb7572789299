"""Parallel reads from, and appends to, a transactions table in a relational database.

Reads are split into ``num_partitions`` ranges of ``order_id`` between the
table's smallest and largest id, which the database computes, so every
executor fetches its own slice over its own connection. Appends first
anti-join against the ids already stored, read the same way, so a rerun
inserts nothing twice. Each task then writes its partition in one database
transaction. A task that fails rolls back and is retried whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.plans.tables import TXN_COLUMNS, TXN_SCHEMA
from paylake.session import cut_lineage


def read_options(
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    num_partitions: int,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Options of a range-partitioned JDBC read of ``table`` on the integer ``key``.

    ``upper`` is inclusive; Spark's bound is a stride end, so one is added
    to keep the largest id in the last range rather than in an open tail.
    """
    return {
        "url": url,
        "dbtable": table,
        "partitionColumn": key,
        "lowerBound": str(lower),
        "upperBound": str(upper + 1),
        "numPartitions": str(max(1, num_partitions)),
        "fetchsize": str(fetch_size),
    }


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple[int, int] | None:
    """Smallest and largest ``key`` in ``table``, computed by the database; None when empty."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) AS key_bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_transactions(
    spark: SparkSession,
    url: str,
    table: str = "transactions",
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
    key: str = "order_id",
) -> DataFrame:
    """The stored transactions, fetched in parallel ranges of ``key``, typed as the table schema."""
    props = dict(properties or {})
    bounds = key_bounds(spark, url, table, key, props)
    reader = spark.read.format("jdbc").options(**props)
    if bounds is None:
        df = reader.options(url=url, dbtable=table).load()
    else:
        df = reader.options(**read_options(url, table, key, bounds[0], bounds[1], num_partitions)).load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TXN_SCHEMA.fields])


def append_new_transactions(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    table: str = "transactions",
    properties: dict[str, str] | None = None,
    num_partitions: int = 16,
    batch_size: int = 5_000,
    key: str = "order_id",
) -> DataFrame:
    """Append the rows whose ``key`` the table does not hold yet; return the rows appended.

    ``num_partitions`` caps the number of concurrent connections the write
    opens. The rows are checkpointed before the write, so the count returned
    and the rows written are the same rows even if an executor is lost.
    """
    props = dict(properties or {})
    stored = read_transactions(spark, url, table, props, key=key).select(key)
    new_rows = cut_lineage(rows.select(*TXN_COLUMNS).join(stored, key, "left_anti"))
    (
        new_rows.write.format("jdbc")
        .options(**props)
        .options(url=url, dbtable=table, numPartitions=str(num_partitions), batchsize=str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .mode("append")
        .save()
    )
    return new_rows
