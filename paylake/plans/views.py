"""Named SQL views over the stored transactions table.

The three reports are published as temporary views defined by SQL text.
A view's text is analysed again each time it is queried, so the file
listing of the table is fresh and rows appended later show up without
registering the views again. The same statements double as an independent
statement of the reports that tests compare the DataFrame functions with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.session import prepare

SOURCE_VIEW = "paylake_transactions"

# Daily count, exact total, mean (6 places) and distinct users per day and status.
DAILY_TRANSACTION_SUMMARY_SQL = """
SELECT to_date(ts) AS transaction_date,
       status,
       count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(avg(amount) AS DECIMAL(14,6)) AS avg_amount,
       count(DISTINCT user_id) AS unique_users
FROM {source}
GROUP BY to_date(ts), status
ORDER BY transaction_date DESC NULLS FIRST, status ASC NULLS LAST
"""

# Per status: each day's count against the previous row, seven rows back and
# the mean of the current and six earlier rows, in exact decimals. The flag
# compares c * n with s times 1.5, 1.1 and 0.8 in whole numbers (scaled by
# ten), so a count exactly on a threshold is never rounded across it.
DAILY_ANOMALY_DETECTION_SQL = """
WITH daily AS (
  SELECT to_date(ts) AS transaction_date, status, count(*) AS daily_count
  FROM {source}
  GROUP BY to_date(ts), status
), framed AS (
  SELECT transaction_date, status, daily_count,
         lag(daily_count, 1) OVER (PARTITION BY status ORDER BY transaction_date ASC NULLS LAST) AS prev_day_count,
         lag(daily_count, 7) OVER (PARTITION BY status ORDER BY transaction_date ASC NULLS LAST) AS week_ago_count,
         sum(daily_count) OVER (PARTITION BY status ORDER BY transaction_date ASC NULLS LAST
                                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s,
         count(daily_count) OVER (PARTITION BY status ORDER BY transaction_date ASC NULLS LAST
                                  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n
  FROM daily
)
SELECT transaction_date, status, daily_count, prev_day_count, week_ago_count,
       CAST(round(CAST(s AS DECIMAL(20,0)) / CAST(n AS DECIMAL(20,0)), 2) AS DECIMAL(20,2)) AS avg_7_days,
       CASE WHEN prev_day_count > 0 THEN
         CAST(round(CAST((daily_count - prev_day_count) * 100 AS DECIMAL(20,0))
                    / CAST(prev_day_count AS DECIMAL(20,0)), 2) AS DECIMAL(20,2)) END AS pct_change_vs_yesterday,
       CASE WHEN s > 0 THEN
         CAST(round(CAST((daily_count * n - s) * 100 AS DECIMAL(20,0))
                    / CAST(s AS DECIMAL(20,0)), 2) AS DECIMAL(20,2)) END AS pct_deviation_from_avg,
       CASE WHEN daily_count * n * 10 > s * 15 THEN 'HIGH_ANOMALY'
            WHEN daily_count * n * 10 > s * 11 THEN 'MODERATE_ANOMALY'
            WHEN daily_count * n * 10 < s * 8 THEN 'LOW_ANOMALY'
            ELSE 'NORMAL' END AS anomaly_flag
FROM framed
ORDER BY transaction_date DESC NULLS FIRST, status ASC NULLS LAST
"""

# Users with more than three 'failed' rows since midnight seven days before
# the newest date of any row.
USERS_FAILED_TRANSACTIONS_SQL = """
SELECT user_id, count(*) AS failed_transactions
FROM {source}
WHERE status = 'failed'
  AND ts >= CAST(date_sub((SELECT max(to_date(ts)) FROM {source}), 7) AS TIMESTAMP_NTZ)
GROUP BY user_id
HAVING count(*) > 3
ORDER BY failed_transactions DESC, user_id ASC
"""

REPORT_VIEWS = {
    "daily_transaction_summary": DAILY_TRANSACTION_SUMMARY_SQL,
    "daily_anomaly_detection": DAILY_ANOMALY_DETECTION_SQL,
    "users_failed_transactions": USERS_FAILED_TRANSACTIONS_SQL,
}


# The reports with parameters, as table functions: name -> (parameters, result columns, query).
# Left out, the parameters give what the views of the same reports return.
REPORT_FUNCTIONS = {
    "daily_transactions_between": (
        "first_day DATE DEFAULT NULL, last_day DATE DEFAULT NULL",
        "transaction_date DATE, status STRING, transaction_count BIGINT, total_amount DECIMAL(20,2), "
        "avg_amount DECIMAL(14,6), unique_users BIGINT",
        """
SELECT to_date(ts), status, count(*), CAST(sum(amount) AS DECIMAL(20,2)), CAST(avg(amount) AS DECIMAL(14,6)), count(DISTINCT user_id)
FROM {source}
WHERE (first_day IS NULL OR ts >= CAST(first_day AS TIMESTAMP_NTZ))
  AND (last_day IS NULL OR ts < CAST(date_add(last_day, 1) AS TIMESTAMP_NTZ))
GROUP BY to_date(ts), status
""",
    ),
    "users_with_transactions": (
        "wanted_status STRING DEFAULT 'failed', days INT DEFAULT 7, more_than BIGINT DEFAULT 3",
        "user_id BIGINT, transactions BIGINT",
        """
SELECT user_id, count(*)
FROM {source}
WHERE status = wanted_status
  AND ts >= CAST(date_sub((SELECT max(to_date(ts)) FROM {source}), days) AS TIMESTAMP_NTZ)
GROUP BY user_id
HAVING count(*) > more_than
""",
    ),
}


def register_source(spark: SparkSession, table_path: str, name: str = SOURCE_VIEW) -> str:
    """Register the Parquet table at ``table_path`` as a view that lists its files on every query."""
    prepare(spark)
    location = table_path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{location}`")
    return name


def publish_transaction_views(spark: SparkSession, table_path: str) -> DataFrame:
    """Register the report views and functions over the table and report the views' current row counts."""
    source = register_source(spark, table_path)
    for view, sql in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {sql.format(source=source)}")
    for function, (parameters, columns, sql) in REPORT_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}({parameters}) RETURNS TABLE({columns}) RETURN {sql.format(source=source)}")
    counts = " UNION ALL ".join(
        f"SELECT '{view}' AS view_name, count(*) AS row_count FROM {view}" for view in REPORT_VIEWS
    )
    return spark.sql(counts)
