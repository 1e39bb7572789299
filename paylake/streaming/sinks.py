"""Sources and idempotent sinks shared by the streaming jobs.

Aggregating streams run in update mode: each micro-batch emits the new
value of every group it changed. :func:`write_batch_changes` stores those
rows in a folder keyed by the micro-batch id, overwriting that folder, so a
micro-batch replayed after a failure rewrites the same folder instead of
adding rows twice. :func:`latest_by_key` reads the current value of every
group: the row of its highest batch id, chosen with a combinable ``max_by``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.plans.tables import read_if_exists
from paylake.session import cut_lineage, prepare

BATCH_COLUMN = "_batch"
# Hidden folder (leading underscore, no "=") listing the batch ids that hold snapshots.
SNAPSHOTS = "_snapshots"
# Micro-batches between snapshots of a change sink.
COMPACT_EVERY = 50
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_in_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disk rather than in the JVM heap.

    The stateful jobs keep a group per key with no watermark, so their state
    grows with the data; RocksDB spills it to disk and checkpoints only the
    changed files. The provider is fixed when a checkpoint is created, so
    every stateful job sets it before it starts.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``.

    The table ``<name>.parquet`` may be one file or a folder of part files.
    ``pattern`` (a file-name glob) picks other files of ``folder`` instead,
    such as one file per arriving batch.
    """
    prepare(spark)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if pattern:
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    return reader.parquet(f"{folder}/{{{name}}}.parquet")  # as a glob, a path may name a file or a folder


def write_batch_changes(
    sink_path: str, keys: list[str] | None = None, compact_every: int | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing each micro-batch's rows under its batch id.

    With ``keys`` and ``compact_every``, every ``compact_every``-th
    micro-batch writes a snapshot instead: the newest value of every key so
    far, read from the folders since the previous snapshot plus the batch's
    own rows. Readers then start from the newest snapshot, so reading the
    current result costs the changes since it, not the whole history. A
    replayed snapshot batch reads the same earlier folders and writes the
    same snapshot again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink_path}/{BATCH_COLUMN}={batch_id}"
        if not (keys and compact_every and batch_id > 0 and batch_id % compact_every == 0):
            batch.write.mode("overwrite").parquet(target)
            return
        spark = batch.sparkSession
        current = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("int"))
        earlier = _changes(spark, sink_path, below=batch_id)
        changes = current if earlier is None else earlier.unionByName(current)
        snapshot = cut_lineage(_latest(changes, keys))
        snapshot.write.mode("overwrite").parquet(target)
        spark.createDataFrame([(batch_id,)], "snapshot bigint").write.mode("append").parquet(f"{sink_path}/{SNAPSHOTS}")

    return write


def _changes(spark: SparkSession, sink_path: str, below: int | None = None) -> DataFrame | None:
    """Change rows from the newest snapshot on; with ``below``, only batches before it."""
    changes = read_if_exists(spark, sink_path)
    if changes is None:
        return None
    marks = read_if_exists(spark, f"{sink_path}/{SNAPSHOTS}")
    if below is not None:
        changes = changes.filter(F.col(BATCH_COLUMN) < below)
        if marks is not None:
            marks = marks.filter(F.col("snapshot") < below)
    snapshot = None if marks is None else marks.agg(F.max("snapshot")).first()[0]
    if snapshot is not None:
        changes = changes.filter(F.col(BATCH_COLUMN) >= snapshot)
    return changes


def _latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def latest_by_key(spark: SparkSession, sink_path: str, keys: list[str]) -> DataFrame:
    """The newest stored version of every key in a change sink."""
    return _latest(_changes(spark, sink_path), keys)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
