"""Requested changes to stored orders.

``amendments`` rows carry ``amendment_id, order_id, new_amount, new_status,
requested_at, reason``; a NULL new value keeps the stored one. The table's
update rule refuses an amount outside 0..2000 and a status over 20
characters, so such amendments are rejected whole. Amendments on orders that
are not stored change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions.parse import to_day
from paylake.operators.landing import AMOUNT_HIGH, AMOUNT_LOW, STATUS_MAX_CHARS


def amount_breaks_rule() -> Column:
    a = F.col("new_amount")
    return a.isNotNull() & ((a < AMOUNT_LOW) | (a > AMOUNT_HIGH))


def status_breaks_rule() -> Column:
    return F.coalesce(F.length("new_status") > STATUS_MAX_CHARS, F.lit(False))


def accepted_amendments(amendments: DataFrame) -> DataFrame:
    """The amendments that break no rule."""
    return amendments.filter(~(amount_breaks_rule() | status_breaks_rule()))


def _on_stored(amendments: DataFrame, store: DataFrame) -> DataFrame:
    return amendments.join(store.select("order_id"), "order_id", "left_semi")


def amendment_amount_violations(amendments: DataFrame, store: DataFrame) -> DataFrame:
    """Amendments of stored orders whose new amount lies outside 0..2000."""
    return _on_stored(amendments, store).filter(amount_breaks_rule()).select("amendment_id", "order_id", "new_amount")


def rejected_amendments(amendments: DataFrame, store: DataFrame) -> DataFrame:
    """Amendments of stored orders that break a rule, with the first rule broken."""
    rule = F.when(amount_breaks_rule(), F.lit("amount_out_of_range")).when(status_breaks_rule(), F.lit("long_status"))
    return (
        _on_stored(amendments, store)
        .withColumn("rule", rule)
        .filter(F.col("rule").isNotNull())
        .select("amendment_id", "order_id", "new_amount", "new_status", "requested_at", "rule")
    )


def amendment_history_per_order(store: DataFrame, amendments: DataFrame) -> DataFrame:
    """Per stored order with amendments: how many, accepted, rejected and the last accepted time."""
    rejected = amount_breaks_rule() | status_breaks_rule()
    return (
        _on_stored(amendments, store)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("amendments"),
            F.count_if(~rejected).alias("accepted"),
            F.count_if(rejected).alias("rejected"),
            F.max(F.when(~rejected, F.col("requested_at"))).alias("last_change"),
        )
    )


def apply_transaction_amendments(store: DataFrame, amendments: DataFrame) -> DataFrame:
    """The stored table with accepted amendments applied in request order.

    Per order, the latest accepted non-NULL amount and status win, ordered by
    ``(requested_at, amendment_id)``. The latest value is a ``max`` over a
    struct led by that order, which combines map-side, so an order with very
    many amendments stays cheap. Applying the same amendments again gives the
    same table. Changes to orders that are not stored find no row in the
    left join, so the store is read once; when the per-order changes are
    small, adaptive execution broadcasts them and the store is not shuffled.
    """
    return _with_changes(store, amendments).select("order_id", "user_id", _amount_after().alias("amount"), "ts", _status_after().alias("status"))


def _amount_after() -> Column:
    return F.coalesce("_amount", "amount").cast("decimal(10,2)")


def _status_after() -> Column:
    return F.coalesce("_status", "status")


def _with_changes(store: DataFrame, amendments: DataFrame) -> DataFrame:
    """The stored orders with the accepted values, if any, in ``_amount`` and ``_status``."""
    accepted = accepted_amendments(amendments)
    order = [F.col("requested_at"), F.col("amendment_id")]

    def latest(c: str) -> Column:
        return F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v"))))["v"]

    changes = accepted.groupBy("order_id").agg(
        latest("new_amount").alias("_amount"), latest("new_status").alias("_status")
    )
    return store.join(changes, "order_id", "left")


def summary_changes(store: DataFrame, amendments: DataFrame) -> DataFrame:
    """Days and statuses whose row count or total amount the amendments change, before and after.

    An order that an amendment changes counts once in its old group and once in
    its new one; any other order is one row that counts in both figures. The
    store is read once, and only daily figures are shuffled by group.
    """
    amount, status = _amount_after(), _status_after()
    none = F.lit(0).cast("decimal(10,2)")

    def entry(status: Column, before: int, after: int, amount_before: Column, amount_after: Column) -> Column:
        return F.struct(
            status.alias("status"), F.lit(before).alias("n0"), F.lit(after).alias("n1"), amount_before.alias("a0"), amount_after.alias("a1")
        )

    moved = F.array(entry(F.col("status"), 1, 0, F.col("amount"), none), entry(status, 0, 1, none, amount))
    entries = F.when(status.eqNullSafe(F.col("status")), F.array(entry(status, 1, 1, F.col("amount"), amount))).otherwise(moved)
    rows = _with_changes(store, amendments).select(to_day("ts").alias("transaction_date"), F.inline(entries))
    figures = rows.groupBy("transaction_date", "status").agg(
        F.sum("n0").alias("count_before"),
        F.sum("n1").alias("count_after"),
        F.sum("a0").alias("total_before"),
        F.sum("a1").alias("total_after"),
    )
    return figures.filter("count_before <> count_after or total_before <> total_after")
