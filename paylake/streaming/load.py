"""Continuous, file-at-a-time transaction load.

Landed rows arrive as files; a file source reads each file whole within one
micro-batch, so each file is checked and loaded all or nothing by the same
rules as the batch loader (:mod:`paylake.operators.ingest`).

Every micro-batch writes its inserted rows into its own folder of the target
table, ``<table>/_batch=<id>``, with overwrite. Its rows are computed against
every stored row except that folder's own, so a micro-batch replayed after a
crash recomputes the same rows and rewrites the same folder: nothing is lost
and nothing is inserted twice. Refused files and per-file outcomes go to an
outcome sink keyed the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylake.operators import ingest
from paylake.plans.tables import TXN_COLUMNS, read_if_exists
from paylake.session import cut_lineage, prepare
from paylake.streaming.sinks import BATCH_COLUMN

PROVENANCE = ("file_name", "line_no")


def _stored_ids(spark: SparkSession, table_path: str, batch_id: int, already_stored: DataFrame | None) -> DataFrame:
    ids = spark.createDataFrame([], "order_id bigint")
    loaded = read_if_exists(spark, table_path)
    if loaded is not None:
        ids = ids.unionByName(loaded.filter(F.col(BATCH_COLUMN) != batch_id).select("order_id"))
    if already_stored is not None:
        ids = ids.unionByName(already_stored.select("order_id"))
    return ids


def start_stream_load(
    spark: SparkSession,
    landed: DataFrame,
    manifest: DataFrame | Callable[[], DataFrame],
    listing: DataFrame | Callable[[], DataFrame],
    table_path: str,
    outcomes_path: str,
    checkpoint: str,
    already_stored: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading each arriving file into the table at ``table_path``.

    ``already_stored`` names rows stored elsewhere whose order ids must be
    skipped too (for example the table's contents before streaming began).
    Pass functions that read ``manifest`` and ``listing`` when files keep
    landing: they are called for every micro-batch, so that a file listed
    after the start is loaded too. Only files with lines get an outcome.
    The table keeps the stored columns plus the two provenance columns.
    """
    prepare(spark)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select(F.col("file_name").alias("path")).distinct()
        expected = (manifest() if callable(manifest) else manifest).join(arrived, "path", "left_semi")
        listed = listing() if callable(listing) else listing
        stored = _stored_ids(spark, table_path, batch_id, already_stored)
        candidates = cut_lineage(ingest.first_rows_of_accepted_batches(expected, listed, batch))
        small = candidates.count() <= ingest.MAX_BROADCAST_IDS
        rows = cut_lineage(ingest.exclude_stored(candidates, stored, broadcast_ids=small))
        rows.select(*TXN_COLUMNS, *PROVENANCE).write.mode("overwrite").parquet(f"{table_path}/{BATCH_COLUMN}={batch_id}")
        outcomes = ingest.batch_outcomes(expected, listed, batch)
        inserted = rows.groupBy(F.col("file_name").alias("path")).agg(F.count(F.lit(1)).alias("rows_inserted"))
        (
            outcomes.join(inserted, "path", "left")
            .withColumn("rows_inserted", F.coalesce("rows_inserted", F.lit(0)).cast("bigint"))
            .write.mode("overwrite")
            .parquet(f"{outcomes_path}/{BATCH_COLUMN}={batch_id}")
        )

    writer = landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def loaded_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """Every row the stream has inserted, with the file line it came from."""
    return spark.read.parquet(table_path).select(*TXN_COLUMNS, *PROVENANCE)
