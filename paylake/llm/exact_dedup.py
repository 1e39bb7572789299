"""Find texts that are identical, keeping one row of each.

Every text becomes a digest. Rows are dealt into runs by their id, each run
holds one entry per digest in the order of the digests, and the runs are merged
in rounds: in each round ``FAN_IN`` runs meet, and every merge keeps the entry's count and its largest
(or smallest) id. A run is numbered by digits in base ``FAN_IN``; each round
replaces one digit by a digit of the digest, so that after the last round a
digest's entries have all met, while no task ever merged more than ``FAN_IN``
entries of one digest. A text that fills a third of the table therefore costs
its tasks no more than any other text.

Entries merge only when SHA-256, an independent 64-bit hash and the byte
length all agree, which verifies each retained id at every level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.session import cut_lineage

FAN_IN = 16
_DIGEST = ("digest", "check", "size")


def _digest(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return F.struct(
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.xxhash64(text).alias("check"),
        F.octet_length(text).alias("size"),
    )


def merge_runs(entries: DataFrame, keep: str = "largest", rounds: int = 2) -> DataFrame:
    """One row per digest: ``keep_id`` and ``group_size``.

    ``entries`` has the digest columns and ``id``. ``FAN_IN ** rounds`` runs
    are merged; two rounds suit up to a few thousand tasks. The kept id travels
    in a struct, for which Spark sorts the entries and merges neighbours.
    """
    best = F.max if keep == "largest" else F.min
    runs = FAN_IN**rounds
    run, slot = F.pmod(F.xxhash64("id"), F.lit(runs)), F.pmod(F.col("check"), F.lit(runs))
    merged = entries.select(*_DIGEST, run.alias("run"), F.col("id").alias("keep_id"), F.lit(1).alias("group_size"))
    for done in range(rounds + 1):
        span = FAN_IN**done
        place = slot % span + F.floor(F.col("run") / span) * span
        merged = (
            merged.withColumn("run", place)
            .groupBy("run", *_DIGEST)
            .agg(best(F.when(F.col("keep_id").isNotNull(), F.struct("keep_id"))).alias("kept"), F.sum("group_size").alias("group_size"))
            .select("run", *_DIGEST, "kept.keep_id", "group_size")
        )
    return merged.drop("run")


def text_classes(docs: DataFrame, text: str = "text", key: str = "doc_id", keep: str = "largest") -> DataFrame:
    """Per row of ``docs``: its id, the id that stays for its text, and the class size.

    Columns: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    A null text counts as empty. Rows that share both id and text are copies
    of one document and get the same answer. Rows without an id are kept only
    when no row with an id has their text. An empty table gives no rows.
    """
    rows = docs.select(F.col(key).alias("id"), _digest(F.col(text)).alias("d")).select("id", "d.*")
    classes = merge_runs(rows, keep)
    return rows.join(classes, list(_DIGEST)).select(
        F.col("id").alias(key),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", keep: str = "largest") -> DataFrame:
    """One row of ``docs`` for each text; columns unchanged. Of rows that share text and id, any one stays."""
    classes = text_classes(docs, text, key, keep).groupBy(F.col(key).alias("class_id"), F.col("text_sha256").alias("class_text"), "kept")
    listed = cut_lineage(classes.agg(F.count("*").alias("copies")).filter("not kept or copies > 1"))
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("digest"))
    same = F.col("id").eqNullSafe(F.col("class_id")) & (F.col("digest") == F.col("class_text"))
    stay = rows.join(listed, same, "left_anti").select("row")
    tied = listed.filter("kept")
    if not tied.isEmpty():
        stay = stay.unionByName(rows.join(tied, same, "left_semi").groupBy("id", "digest").agg(F.first("row").alias("row")).select("row"))
    return stay.select("row.*")
