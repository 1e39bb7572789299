"""How users behave over time: whether they come back, and whether failed payments are made good.

Input frames are the stored transactions. Rows without a time don't count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.parse import safe_share, to_day


def weekly_user_retention(txn: DataFrame) -> DataFrame:
    """Share of the users who started in a week (named by its Monday) that came back in each later week.

    A user shrinks to the set of weeks they were active in before anything is
    shuffled, so a very busy user costs no more than others.
    """
    weeks = (
        txn.filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set(F.trunc(to_day("ts"), "week")).alias("_weeks"))
    )
    active = weeks.select(F.array_min("_weeks").alias("cohort_week"), F.explode("_weeks").alias("_week"))
    later = (F.date_diff("_week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("users"))
    # Every user is active in their first week.
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", everyone).withColumn("retention", safe_share(F.col("users"), F.col("cohort_users")))


def failed_payment_recovery(txn: DataFrame, failed: str = "failed", completed: str = "completed") -> DataFrame:
    """Per day, failed payments, those followed by a completed one of the same user within 24 hours, and the money lost.

    What follows a failure within 24 hours lies on its date or the next one. A
    completed payment therefore joins the rows of its own date and of the date
    before, and each user's dates are sorted apart: no task gets all rows of a
    busy user, and the table is read and shuffled once.
    """
    second = 1_000_000
    day, bad = to_day("ts"), F.col("status") == failed
    rows = txn.filter(F.col("ts").isNotNull() & F.col("status").isin(failed, completed)).select(
        "user_id",
        F.explode(F.when(bad, F.array(day)).otherwise(F.array(day, F.date_sub(day, 1)))).alias("transaction_date"),
        F.unix_micros(F.col("ts").cast("timestamp")).alias("_at"),
        F.when(bad, F.col("amount")).alias("_amount"),
        bad.alias("_failed"),
    )
    after = Window.partitionBy("user_id", "transaction_date").orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    wait = F.min(F.when(~F.col("_failed"), F.col("_at"))).over(after) - F.col("_at")
    failures = rows.withColumn("_wait", wait).filter("_failed")
    failures = failures.withColumn("_wait", F.when(F.col("_wait") <= 24 * 3600 * second, F.col("_wait")))
    lost = F.sum(F.when(F.col("_wait").isNull(), F.col("_amount")))
    return failures.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("failed"),
        F.count("_wait").alias("recovered"),
        F.sum("_amount").cast("decimal(20,2)").alias("failed_amount"),
        F.coalesce(lost, F.lit(0)).cast("decimal(20,2)").alias("lost_amount"),
        F.avg(F.col("_wait") / second).alias("avg_recovery_seconds"),
    )
