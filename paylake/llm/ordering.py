"""Number the rows of a sorted table, however large its groups are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.session import cut_lineage

#: Most runs (one per task and group) that are broadcast; a run takes about 100 bytes.
MAX_BROADCAST_RUNS = 100_000


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, the row's number from 0 in its ``group`` by ``order``, and ``group_size``.

    The rows are sorted over all tasks by ranges, so a group may hold any
    share of them. Each task numbers its own run of a group, and a small table
    of the runs tells how many rows lie before each. ``group`` may not be
    null. Rows that tie get their numbers in any order.
    """
    # Stored first, since choosing the ranges reads the rows once more.
    ranged = cut_lineage(rows).repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = cut_lineage(ranged.withColumn("_at", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_task", F.shiftright("_at", 33))
    of_group = Window.partitionBy(group)
    before = of_group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = ranged.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("n"))
    runs = cut_lineage(
        runs.select(
            group,
            "_task",
            (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
            F.sum("n").over(of_group).alias("group_size"),
        )
    )
    if runs.count() <= MAX_BROADCAST_RUNS:
        runs = F.broadcast(runs)
    return ranged.join(runs, [group, "_task"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")
