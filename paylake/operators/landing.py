"""Checks and casts for landed transaction CSV rows.

Landed rows arrive as text, one row per data line of a batch file:
``file_name, line_no, order_id, user_id, amount, ts, status[, extras]``.
Exact copies of a line share ``(file_name, line_no)`` and count once. Rows
are cast by column name to the stored table's types, and every line is
checked against the table's rules before any batch may load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions.parse import file_date, parse_amount, parse_int64, parse_landed_ts, to_day
from paylake.sources.tables import distinct_lines

RAW_COLUMNS = ("order_id", "user_id", "amount", "ts", "status")
TYPED_COLUMNS = ("order_id", "user_id", "amount", "ts", "status")
STATUS_MAX_CHARS = 20
AMOUNT_LOW = 0
AMOUNT_HIGH = 2000

# Rule names, in the order checks are reported.
RULES = (
    "null_order_id",
    "null_user_id",
    "null_amount",
    "bad_order_id",
    "bad_user_id",
    "bad_amount",
    "amount_out_of_range",
    "bad_ts",
    "long_status",
)


def raw_lines(landing: DataFrame) -> DataFrame:
    """One row per landed line, raw text columns picked by name (extras dropped)."""
    return distinct_lines(landing.select("file_name", "line_no", *RAW_COLUMNS))


def typed_values() -> list[Column]:
    """The table's typed columns computed from the raw text columns."""
    return [
        parse_int64("order_id").alias("order_id"),
        parse_int64("user_id").alias("user_id"),
        parse_amount("amount").alias("amount"),
        parse_landed_ts("ts").alias("ts"),
        F.col("status").alias("status"),
    ]


def cast_transaction_rows(landing: DataFrame) -> DataFrame:
    """Landed lines cast to the stored types; text that does not cast becomes NULL."""
    return raw_lines(landing).select("file_name", "line_no", *typed_values())


def rule_checks(amount_rule: bool = True) -> list[tuple[str, Column, Column]]:
    """``(rule, broken, raw_value)`` for every table rule, over raw columns."""
    oid, uid, amt, ts, st = (F.col(c) for c in RAW_COLUMNS)
    amount = parse_amount(amt)
    checks = [
        ("null_order_id", oid.isNull(), F.lit(None).cast("string")),
        ("null_user_id", uid.isNull(), F.lit(None).cast("string")),
        ("null_amount", amt.isNull(), F.lit(None).cast("string")),
        ("bad_order_id", oid.isNotNull() & parse_int64(oid).isNull(), oid),
        ("bad_user_id", uid.isNotNull() & parse_int64(uid).isNull(), uid),
        ("bad_amount", amt.isNotNull() & amount.isNull(), amt),
        ("amount_out_of_range", amount.isNotNull() & ((amount < AMOUNT_LOW) | (amount > AMOUNT_HIGH)), amt),
        ("bad_ts", ts.isNotNull() & parse_landed_ts(ts).isNull(), ts),
        ("long_status", F.coalesce(F.length(st) > STATUS_MAX_CHARS, F.lit(False)), st),
    ]
    if not amount_rule:
        checks = [c for c in checks if c[0] != "amount_out_of_range"]
    return checks


def breaks_any_rule(amount_rule: bool = True) -> Column:
    """True when a raw line breaks at least one table rule."""
    conds = [cond for _, cond, _ in rule_checks(amount_rule)]
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return out


def violations(landing: DataFrame, amount_rule: bool = True) -> DataFrame:
    """One row per broken rule of each distinct line: ``file_name, line_no, rule, raw_value``."""
    return violations_of_lines(raw_lines(landing), amount_rule)


def violations_of_lines(lines: DataFrame, amount_rule: bool = True) -> DataFrame:
    """:func:`violations` over lines already made distinct by :func:`raw_lines`."""
    broken = F.array_compact(
        F.array(
            *[
                F.when(cond, F.struct(F.lit(rule).alias("rule"), raw.alias("raw_value")))
                for rule, cond, raw in rule_checks(amount_rule)
            ]
        )
    )
    flagged = lines.select("file_name", "line_no", broken.alias("_broken"))
    return flagged.select("file_name", "line_no", F.explode("_broken").alias("_v")).select(
        "file_name", "line_no", "_v.rule", "_v.raw_value"
    )


def quarantine_invalid_transactions(landing: DataFrame) -> DataFrame:
    """Every landed line that breaks a table rule, once per broken rule."""
    return violations(landing)


def transaction_rule_violations(landing: DataFrame) -> DataFrame:
    """Violating lines per file and rule; files without violations have no rows."""
    return violations(landing).groupBy("file_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


def first_row_per_order(landing: DataFrame) -> DataFrame:
    """For each castable order id: its first line in (file, line) order and its line count.

    The first line is a ``min`` over ``(file_name, line_no)``, which combines
    map-side, so an order id sent many times never gathers in one task.
    """
    keyed = raw_lines(landing).select("file_name", "line_no", parse_int64("order_id").alias("order_id"))
    return (
        keyed.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct("file_name", "line_no")).alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select("order_id", "_first.file_name", "_first.line_no", "copies")
    )


def conflicting_redeliveries(landing: DataFrame, store: DataFrame) -> DataFrame:
    """Landed lines re-sending a stored order with other values, and which columns differ.

    NULL equals NULL; raw text that does not cast counts as different.
    """
    typed = raw_lines(landing).select(
        "file_name",
        "line_no",
        *[F.col(c).alias(f"_raw_{c}") for c in RAW_COLUMNS],
        *typed_values(),
    )
    stored = store.select(*[F.col(c).alias(f"_st_{c}") for c in TYPED_COLUMNS])
    joined = typed.join(stored, F.col("order_id") == F.col("_st_order_id"), "inner")

    def differs(c: str) -> Column:
        uncast = F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()
        return uncast | ~F.col(c).eqNullSafe(F.col(f"_st_{c}"))

    names = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in ("user_id", "amount", "ts", "status")]))
    return joined.select("file_name", "line_no", "order_id", names.alias("differing_columns")).filter(
        F.size("differing_columns") > 0
    )


def duplicate_order_conflicts(landing: DataFrame) -> DataFrame:
    """Order ids sent on several lines whose raw values disagree."""
    version = F.struct(*[F.col(c) for c in ("user_id", "amount", "ts", "status")])
    keyed = raw_lines(landing).select(parse_int64("order_id").alias("order_id"), version.alias("_version"))
    return (
        keyed.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("_version").alias("versions"))
        .filter(F.col("versions") >= 2)
    )


def late_transactions(landing: DataFrame, max_days: int = 1) -> DataFrame:
    """Lines whose time lies more than ``max_days`` days before their file's date."""
    typed = raw_lines(landing).select(
        "file_name", "line_no", parse_landed_ts("ts").alias("ts"), file_date("file_name").alias("file_date")
    )
    late = F.datediff(F.col("file_date"), to_day("ts"))
    return (
        typed.filter(F.col("ts").isNotNull())
        .select("file_name", "line_no", "ts", "file_date", late.cast("int").alias("days_late"))
        .filter(F.col("days_late") > max_days)
    )
