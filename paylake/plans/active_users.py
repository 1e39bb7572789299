"""Exact active users that grow with each load, from bitmaps instead of transactions.

Each load stores, for every day and status, a bitmap of the users in it. Merged
bitmaps count a user once wherever they appear, so figures over any days or
statuses come from the stored bitmaps alone, also when rows arrive late. A load
has a folder of its own, so running it again replaces what it stored.

A bitmap covers 32,768 neighbouring user ids and takes at most 4 KB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.parse import to_day
from paylake.session import prepare

WEEK, MONTH = 7, 30


def store_load(transactions: DataFrame, store: str, load: str) -> None:
    """Store the users of the transactions that the load named ``load`` added."""
    prepare(transactions.sparkSession)
    per_group = transactions.groupBy(to_day("ts").alias("transaction_date"), "status", F.bitmap_bucket_number("user_id").alias("bucket"))
    users = per_group.agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users"))
    users.write.mode("overwrite").parquet(f"{store}/load={load}")


def stored_users(spark: SparkSession, store: str) -> DataFrame:
    """``transaction_date, status, bucket, users`` of all loads; a group may have several rows."""
    return spark.read.parquet(store).drop("load")


def unique_users(users: DataFrame, *groups: str) -> DataFrame:
    """The exact number of users per group, such as ``transaction_date`` and ``status``."""
    merged = users.groupBy(*groups, "bucket").agg(F.bitmap_or_agg("users").alias("users"))
    return merged.groupBy(*groups).agg(F.sum(F.bitmap_count("users")).alias("unique_users"))


def rolling_active_users(users: DataFrame) -> DataFrame:
    """Per date with transactions: users on it, in the 7 dates and in the 30 dates ending with it.

    Each date's bitmaps are handed to the dates whose window they lie in, so
    no date needs its windows' users in one place. Rows without a time don't
    count.
    """
    daily = users.filter("transaction_date is not null").groupBy("transaction_date", "bucket").agg(F.bitmap_or_agg("users").alias("users"))
    handed = daily.select("transaction_date", "bucket", "users", F.explode(F.sequence(F.lit(0), F.lit(MONTH - 1))).alias("age"))
    handed = handed.withColumn("transaction_date", F.date_add("transaction_date", F.col("age")))
    handed = handed.join(daily.select("transaction_date").distinct(), "transaction_date", "left_semi")

    def within(days: int) -> Column:
        return F.bitmap_or_agg(F.when(F.col("age") < days, F.col("users")))

    merged = handed.groupBy("transaction_date", "bucket").agg(within(1).alias("day"), within(WEEK).alias("week"), within(MONTH).alias("month"))
    names = {"day": "daily_users", "week": "weekly_users", "month": "monthly_users"}
    return merged.groupBy("transaction_date").agg(*(F.sum(F.bitmap_count(c)).alias(name) for c, name in names.items()))
