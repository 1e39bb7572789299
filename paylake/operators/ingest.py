"""Batch arrival audit and the validated, idempotent transaction load.

Inputs:

* ``manifest``: ``batch_id, path, kind, expected_at, min_size_kb`` - files
  expected to arrive;
* ``listing``: ``path, size_bytes, modified_at`` - files present;
* ``landing``: rows of the landed CSV batch files (see
  :mod:`paylake.operators.landing`);
* ``store``: the stored transactions table.

A batch is refused whole when its file is missing, empty or too small, has
no lines, or any line breaks a rule. Of the accepted batches, the first line
of each order id in (path, line) order wins, and ids already stored are
skipped, so loading twice inserts nothing the second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.operators.landing import breaks_any_rule, raw_lines, typed_values

TRANSACTION_KIND = "transactions"
VERDICTS = ("ok", "too_small", "missing_or_empty")
# Most candidate order ids broadcast to filter the store: about 16 bytes each, so ~320 MB.
MAX_BROADCAST_IDS = 20_000_000


def file_verdict(size: Column, min_size_kb: Column) -> Column:
    """``missing_or_empty`` for an unlisted or zero-byte file, ``too_small`` under the minimum, else ``ok``."""
    return (
        F.when(size.isNull() | (size == 0), F.lit("missing_or_empty"))
        .when(size < min_size_kb.cast("bigint") * 1024, F.lit("too_small"))
        .otherwise(F.lit("ok"))
    )


def audit_input_files(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Each manifest row checked against the listing; no file content is read."""
    sizes = listing.select("path", "size_bytes")
    joined = manifest.join(sizes, "path", "left")
    return joined.select(
        "batch_id",
        "path",
        "kind",
        "size_bytes",
        file_verdict(F.col("size_bytes"), F.col("min_size_kb")).alias("verdict"),
    )


def unexpected_files(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Listed files that no manifest row expects."""
    return listing.join(manifest.select("path"), "path", "left_anti").select("path", "size_bytes", "modified_at")


def daily_file_arrival_report(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Per expected day and kind: expected files and how many are ok, too small or missing."""
    audited = audit_input_files(manifest.select("batch_id", "path", "kind", "min_size_kb", "expected_at"), listing)
    audited = audited.join(manifest.select("batch_id", "expected_at"), "batch_id")
    v = F.col("verdict")
    return audited.groupBy(F.to_date("expected_at").alias("expected_date"), "kind").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if(v == "ok").alias("ok"),
        F.count_if(v == "too_small").alias("too_small"),
        F.count_if(v == "missing_or_empty").alias("missing_or_empty"),
    )


def transaction_batches(manifest: DataFrame, listing: DataFrame, kind: str = TRANSACTION_KIND) -> DataFrame:
    """Distinct batch paths of ``kind`` with their listed size and smallest minimum size."""
    batches = (
        manifest.filter(F.col("kind") == kind)
        .groupBy("path")
        .agg(F.min("min_size_kb").alias("min_size_kb"))
    )
    return batches.join(listing.select("path", "size_bytes"), "path", "left")


def _outcomes(batches: DataFrame, lines: DataFrame, amount_rule: bool) -> DataFrame:
    per_file = lines.groupBy(F.col("file_name").alias("path")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(breaks_any_rule(amount_rule)).alias("_bad")
    )
    joined = batches.join(per_file, "path", "left")
    size, n = F.col("size_bytes"), F.coalesce(F.col("lines"), F.lit(0))
    reason = (
        F.when(size.isNull() | (size == 0), F.lit("file_missing_or_empty"))
        .when(size < F.col("min_size_kb").cast("bigint") * 1024, F.lit("file_too_small"))
        .when(n == 0, F.lit("no_rows"))
        .when(F.coalesce(F.col("_bad"), F.lit(0)) > 0, F.lit("invalid_rows"))
    )
    return joined.select(
        "path",
        n.cast("bigint").alias("lines"),
        F.when(reason.isNull(), "loaded").otherwise("refused").alias("outcome"),
        reason.alias("reason"),
    )


def _first_rows(outcomes: DataFrame, lines: DataFrame) -> DataFrame:
    accepted = outcomes.filter(F.col("outcome") == "loaded").select(F.col("path").alias("file_name"))
    typed = lines.join(accepted, "file_name", "left_semi").select("file_name", "line_no", *typed_values())
    return (
        typed.groupBy("order_id")
        .agg(F.min(F.struct("file_name", "line_no", "user_id", "amount", "ts", "status")).alias("_r"))
        .select("order_id", "_r.user_id", "_r.amount", "_r.ts", "_r.status", "_r.file_name", "_r.line_no")
    )


def _new_rows(outcomes: DataFrame, lines: DataFrame, store: DataFrame) -> DataFrame:
    return exclude_stored(_first_rows(outcomes, lines), store)


def exclude_stored(candidates: DataFrame, store: DataFrame, broadcast_ids: bool = False) -> DataFrame:
    """The candidate rows whose ``order_id`` the store does not hold.

    With ``broadcast_ids`` the candidate ids are broadcast to filter the
    store's ids where they are read, so a store far larger than the batch
    is scanned (one column) but never shuffled; only the stored ids that
    match a candidate take part in the anti join. Callers set it only when
    the number of candidates is known and bounded.
    """
    stored = store.select("order_id")
    if broadcast_ids:
        stored = stored.join(F.broadcast(candidates.select("order_id")), "order_id", "left_semi")
    return candidates.join(stored, "order_id", "left_anti")


def outcomes_of_lines(manifest: DataFrame, listing: DataFrame, lines: DataFrame, amount_rule: bool = True) -> DataFrame:
    """:func:`batch_outcomes` over landed lines already made distinct by ``raw_lines``."""
    return _outcomes(transaction_batches(manifest, listing), lines, amount_rule)


def first_rows_of_lines(outcomes: DataFrame, lines: DataFrame) -> DataFrame:
    """First line per order id of the batches ``outcomes`` accepts, from distinct landed lines."""
    return _first_rows(outcomes, lines)


def first_rows_of_accepted_batches(manifest: DataFrame, listing: DataFrame, landing: DataFrame, amount_rule: bool = True) -> DataFrame:
    """First line per order id of the accepted batches, before stored ids are removed."""
    lines = raw_lines(landing)
    return _first_rows(_outcomes(transaction_batches(manifest, listing), lines, amount_rule), lines)


def batch_outcomes(manifest: DataFrame, listing: DataFrame, landing: DataFrame, amount_rule: bool = True) -> DataFrame:
    """Per batch path: ``lines``, ``outcome`` (loaded or refused) and the first ``reason``.

    Line counts and rule checks come from one aggregate over the distinct
    landed lines; only the per-file result meets the manifest.
    """
    return _outcomes(transaction_batches(manifest, listing), raw_lines(landing), amount_rule)


def rows_to_insert(manifest: DataFrame, listing: DataFrame, landing: DataFrame, store: DataFrame, amount_rule: bool = True) -> DataFrame:
    """The rows a load inserts: first line per order id of accepted batches, minus stored ids.

    The verdicts and the rows come from the same distinct landed lines, so
    Spark shuffles them once and reuses that exchange. The earliest line per
    id is a ``min`` over ``(file_name, line_no, ...)``, which combines
    map-side; the stored ids are removed with an anti join on ``order_id``
    that reads only that column of the store.
    """
    lines = raw_lines(landing)
    outcomes = _outcomes(transaction_batches(manifest, listing), lines, amount_rule)
    return _new_rows(outcomes, lines, store)


def batch_load_outcomes(manifest: DataFrame, listing: DataFrame, landing: DataFrame, store: DataFrame, amount_rule: bool = True) -> DataFrame:
    """Per batch: line count, loaded or refused, first reason and rows it inserts."""
    lines = raw_lines(landing)
    outcomes = _outcomes(transaction_batches(manifest, listing), lines, amount_rule)
    inserted = (
        _new_rows(outcomes, lines, store)
        .groupBy(F.col("file_name").alias("path"))
        .agg(F.count(F.lit(1)).alias("_inserted"))
    )
    return outcomes.join(inserted, "path", "left").select(
        "path", "lines", "outcome", "reason", F.coalesce(F.col("_inserted"), F.lit(0)).cast("bigint").alias("rows_inserted")
    )


def file_outcomes(files: DataFrame, records: DataFrame) -> DataFrame:
    """Per whole file: ``lines``, ``outcome`` (loaded or refused) and ``reason``.

    ``records`` are the files' records with ``refused`` set where a file could
    not be read. A file without records or with an invalid one is refused too.
    """
    found = records.groupBy(F.col("file_name").alias("path")).agg(
        F.count("line_no").alias("lines"), F.max("refused").alias("_refused"), F.count_if(breaks_any_rule()).alias("_bad")
    )
    lines = F.coalesce("lines", F.lit(0))
    reason = F.coalesce("_refused", F.when(lines == 0, "no_rows").when(F.col("_bad") > 0, "invalid_rows"))
    return files.select("path").join(found, "path", "left").select(
        "path", lines.alias("lines"), F.when(reason.isNull(), "loaded").otherwise("refused").alias("outcome"), reason.alias("reason")
    )


def load_reconciliation(manifest: DataFrame, listing: DataFrame, landing: DataFrame, store: DataFrame) -> DataFrame:
    """Per batch, its landed lines counted as refused, already stored, duplicate or inserted.

    The four classes are counted on their own; the query fails if they don't
    add up to the landed lines. Lines are counted per order and file before
    the orders of different files meet, so an order sent very often stays cheap.
    """
    lines = raw_lines(landing)
    outcomes = _outcomes(transaction_batches(manifest, listing), lines, amount_rule=True)
    accepted = outcomes.filter(F.col("outcome") == "loaded").select(F.col("path").alias("file_name"))
    orders = lines.join(accepted, "file_name", "left_semi").groupBy(typed_values()[0], "file_name").agg(F.count(F.lit(1)).alias("n"))
    stored = store.select("order_id", F.lit(True).alias("stored"))
    first = (F.col("file_name") == F.min("file_name").over(Window.partitionBy("order_id"))).cast("int")
    orders = orders.withColumn("first", first).join(stored, "order_id", "left")
    new = F.col("stored").isNull()
    counted = orders.groupBy(F.col("file_name").alias("path")).agg(
        F.sum(F.when(new, F.col("first"))).alias("inserted"),
        F.sum(F.when(new, F.col("n") - F.col("first"))).alias("duplicate"),
        F.sum(F.when(~new, F.col("n"))).alias("already_stored"),
    )
    classes = ("inserted", "refused", "duplicate", "already_stored")
    refused = F.when(F.col("outcome") == "refused", F.col("lines"))
    counts = outcomes.join(counted, "path", "left").withColumn("refused", refused).na.fill(0, list(classes))
    total = sum((F.col(c) for c in classes), F.lit(0))
    lost = F.raise_error(F.concat(F.lit("lines of a batch are not accounted for: "), "path")).cast("bigint")
    return counts.select("path", F.when(total == F.col("lines"), F.col("lines")).otherwise(lost).alias("landed"), *classes)
