"""Reports over the stored transactions table.

Input frames follow the table's schema: ``order_id bigint, user_id bigint,
amount decimal(10,2), ts timestamp_ntz, status string``. Status text is
compared exactly; NULL dates and NULL statuses form groups of their own.
All functions are lazy ``DataFrame -> DataFrame`` transformations.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.parse import floor_hour, round_ratio, safe_share, to_day


def _by_day_status(txn: DataFrame) -> DataFrame:
    return txn.withColumn("transaction_date", to_day("ts"))


def sort_newest_first(df: DataFrame, day: str = "transaction_date", key: str = "status") -> DataFrame:
    """Newest day first with the NULL day on top, then the key ascending, NULL last."""
    return df.orderBy(F.col(day).desc_nulls_first(), F.col(key).asc_nulls_last())


def daily_transaction_summary(txn: DataFrame) -> DataFrame:
    """Count, exact total, mean (6 places, half up) and distinct users per day and status."""
    out = _by_day_status(txn).groupBy("transaction_date", "status").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        F.avg("amount").cast("decimal(14,6)").alias("avg_amount"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    return sort_newest_first(out)


def flag_series(
    counts: DataFrame,
    series: str,
    order: str,
    count: str,
    window: int = 7,
    high: float = 1.5,
    moderate: float = 1.1,
    low: float = 0.8,
    names: tuple[str, str, str, str, str, str] = (
        "prev_day_count",
        "week_ago_count",
        "avg_7_days",
        "pct_change_vs_yesterday",
        "pct_deviation_from_avg",
        "anomaly_flag",
    ),
) -> DataFrame:
    """Compare each count of a series with earlier rows and its moving mean.

    Within each ``series`` ordered by ``order`` ascending (NULL last): the
    counts one and ``window`` rows back, the mean of the current row and up
    to ``window - 1`` before it, the percent change against the previous row
    and the percent distance from the exact (unrounded) mean. The flag is
    the first strict match of ``c*n > high*s``, ``> moderate*s``,
    ``< low*s``. Ratios are exact decimals rounded half away from zero.
    """
    w = Window.partitionBy(series).orderBy(F.col(order).asc_nulls_last())
    frame = w.rowsBetween(-(window - 1), Window.currentRow)
    c = F.col(count)
    p = F.lag(c, 1).over(w)
    s = F.sum(c).over(frame)
    n = F.count(c).over(frame)
    prev_name, week_name, avg_name, change_name, dev_name, flag_name = names
    staged = counts.select(
        "*",
        p.alias(prev_name),
        F.lag(c, window).over(w).alias(week_name),
        s.alias("_s"),
        n.alias("_n"),
    )
    c, p, s, n = F.col(count), F.col(prev_name), F.col("_s"), F.col("_n")

    def compare(x: float) -> tuple[Column, Column]:
        # c*n against x*s exactly: x = a/b in lowest terms, so compare c*n*b with a*s.
        a, b = Decimal(str(x)).as_integer_ratio()
        return c * n * F.lit(b), s * F.lit(a)

    def above(x: float) -> Column:
        left, right = compare(x)
        return left > right

    def below(x: float) -> Column:
        left, right = compare(x)
        return left < right

    flag = (
        F.when(above(high), "HIGH_ANOMALY")
        .when(above(moderate), "MODERATE_ANOMALY")
        .when(below(low), "LOW_ANOMALY")
        .otherwise("NORMAL")
    )
    return staged.select(
        *[x for x in counts.columns],
        prev_name,
        week_name,
        round_ratio(s, n, 2).alias(avg_name),
        F.when(p > 0, round_ratio((c - p) * 100, p, 2)).alias(change_name),
        F.when(s > 0, round_ratio((c * n - s) * 100, s, 2)).alias(dev_name),
        flag.alias(flag_name),
    )


def daily_counts(txn: DataFrame) -> DataFrame:
    """Rows per day and status; a day without rows has no row."""
    return _by_day_status(txn).groupBy("transaction_date", "status").agg(F.count(F.lit(1)).alias("daily_count"))


def daily_anomaly_detection(txn: DataFrame, window: int = 7, high: float = 1.5, moderate: float = 1.1, low: float = 0.8) -> DataFrame:
    """Flag each day's count per status against earlier rows and the moving mean."""
    flagged = flag_series(daily_counts(txn), "status", "transaction_date", "daily_count", window, high, moderate, low)
    return sort_newest_first(flagged)


def anomaly_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days and statuses whose anomaly flag differs between two states of :func:`daily_counts`.

    A group that one state lacks counts 0 there and is normal. A flag can change
    while its own count stays, because its moving mean changed.
    """

    def flags(counts: DataFrame, state: str) -> DataFrame:
        flagged = flag_series(counts, "status", "transaction_date", "daily_count")
        return flagged.select("transaction_date", "status", F.struct("daily_count", "anomaly_flag").alias(state))

    both = flags(before, "before").unionByName(flags(after, "after"), allowMissingColumns=True)
    both = both.groupBy("transaction_date", "status").agg(F.max("before").alias("_before"), F.max("after").alias("_after"))
    states = (("before", F.col("_before")), ("after", F.col("_after")))
    changes = both.select(
        "transaction_date",
        "status",
        *(F.coalesce(s["daily_count"], F.lit(0)).cast("bigint").alias(f"count_{name}") for name, s in states),
        *(F.coalesce(s["anomaly_flag"], F.lit("NORMAL")).alias(f"flag_{name}") for name, s in states),
    )
    return changes.filter("flag_before <> flag_after")


def failure_cutoff(txn: DataFrame, days: int = 7) -> Column:
    """Midnight ``days`` days before the newest calendar date of any row.

    The newest date is a scalar subquery, so the cutoff is a constant that
    reaches the scan as a pushed filter.
    """
    anchor = txn.select(F.max(to_day("ts"))).scalar()
    return F.date_sub(anchor, days).cast("timestamp_ntz")


def users_failed_transactions(txn: DataFrame, status: str = "failed", days: int = 7, more_than: int = 3) -> DataFrame:
    """Users with more than ``more_than`` rows of ``status`` since the cutoff, most first."""
    cutoff = failure_cutoff(txn, days)
    counts = (
        txn.filter((F.col("status") == status) & (F.col("ts") >= cutoff))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("failed_transactions"))
        .filter(F.col("failed_transactions") > more_than)
    )
    return counts.orderBy(F.col("failed_transactions").desc(), F.col("user_id").asc())


def users_failed_transactions_history(txn: DataFrame, status: str = "failed", days: int = 7, more_than: int = 3) -> DataFrame:
    """For every date of the table, users over the failure limit in the trailing ``days + 1`` dates.

    Failures are first counted per user and date (combined map-side, so a
    hot user costs one row per date), then each count is credited to the
    ``days + 1`` as-of dates whose range covers it and summed. Only dates on
    which some row exists are reported.
    """
    per_day = (
        txn.filter((F.col("status") == status) & F.col("ts").isNotNull())
        .groupBy("user_id", to_day("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spread = per_day.select(
        "user_id", F.explode(F.sequence(F.col("day"), F.date_add("day", days))).alias("as_of_date"), "n"
    )
    totals = (
        spread.groupBy("as_of_date", "user_id")
        .agg(F.sum("n").alias("failed_transactions"))
        .filter(F.col("failed_transactions") > more_than)
    )
    dates = txn.filter(F.col("ts").isNotNull()).select(to_day("ts").alias("as_of_date")).distinct()
    return totals.join(dates, "as_of_date", "left_semi").select("as_of_date", "user_id", "failed_transactions")


def user_daily_activity(txn: DataFrame, status: str = "failed") -> DataFrame:
    """Per user and day: rows, exact amount total and rows with the failure status."""
    return _by_day_status(txn).groupBy("user_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        F.count_if(F.col("status") == status).alias("failed"),
    )


def user_failure_ratio(txn: DataFrame, status: str = "failed") -> DataFrame:
    """Per user: lifetime rows, failures and their share."""
    out = txn.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("status") == status).alias("failed"),
    )
    return out.withColumn("failure_ratio", safe_share(F.col("failed"), F.col("transactions")))


def daily_status_share(txn: DataFrame) -> DataFrame:
    """Each status's share of the day's rows; shares of a day add up to one."""
    counts = _by_day_status(txn).groupBy("transaction_date", "status").agg(F.count(F.lit(1)).alias("transactions"))
    day_total = F.sum("transactions").over(Window.partitionBy("transaction_date"))
    return counts.withColumn("day_total", day_total).withColumn(
        "share", safe_share(F.col("transactions"), F.col("day_total"))
    )


def hourly_transaction_volume(txn: DataFrame) -> DataFrame:
    """Rows and exact amount per clock hour and status."""
    return txn.groupBy(floor_hour("ts").alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
    )


def amount_distribution(txn: DataFrame, width: int = 100) -> DataFrame:
    """Histogram of amounts per status in buckets of ``width``."""
    bucket = (F.floor(F.col("amount") / width) * width).cast("int")
    return txn.groupBy("status", bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
    )


def top_users_by_amount(txn: DataFrame, k: int = 10, status: str = "completed") -> DataFrame:
    """The ``k`` users with the largest exact total of ``status`` rows.

    Ties go to the smaller user id. The ranking is a top-k sort (each task
    keeps its best ``k`` before a single merge), not a global window.
    """
    totals = (
        txn.filter(F.col("status") == status)
        .groupBy("user_id")
        .agg(
            F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )
    order = [F.col("total_amount").desc(), F.col("user_id").asc()]
    best = totals.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(rank.alias("rank"), "user_id", "total_amount", "transactions")


def status_value_inventory(txn: DataFrame) -> DataFrame:
    """Every distinct status text with its count and its trimmed lower-case form."""
    counts = txn.groupBy("status").agg(F.count(F.lit(1)).alias("transactions"))
    normalized = F.lower(F.trim(F.col("status")))
    return counts.select(
        "status",
        "transactions",
        normalized.alias("normalized"),
        (F.col("status") != normalized).alias("variant"),
    )


def approx_unique_users_daily(txn: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per day and status from mergeable HLL sketches.

    Sketches combine map-side, so a hot group never needs its users in one
    place. Small groups are counted exactly (list mode of the sketch); with
    ``lg_k = 14`` the relative standard error of large groups is about 0.8%
    and a full sketch takes 8 KiB.
    """
    return _by_day_status(txn).groupBy("transaction_date", "status").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("approx_users")
    )


def approx_amount_quantiles_daily(txn: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of amount per day and status.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error at most ``n / accuracy``: a tenth of a percent of the group by
    default, while the summaries stay small enough to merge cheaply when a
    group spans thousands of tasks.
    """
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return (
        _by_day_status(txn)
        .groupBy("transaction_date", "status")
        .agg(q.alias("_q"))
        .select(
            "transaction_date",
            "status",
            F.col("_q")[0].cast("decimal(10,2)").alias("p50_amount"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p95_amount"),
        )
    )


def status_normalized_daily_summary(txns: DataFrame) -> DataFrame:
    """The daily summary with case and outer spaces of a status ignored."""
    return daily_transaction_summary(txns.withColumn("status", F.lower(F.trim("status"))))
