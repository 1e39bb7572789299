-- Per status, each day's count against the previous row, seven rows back and the
-- mean of the current and six earlier rows; ratios rounded half up to 2 places.
WITH daily AS (
  SELECT CAST(ts AS DATE) AS transaction_date, status, count(*) AS c
  FROM txn_store GROUP BY 1, 2
), framed AS (
  SELECT transaction_date, status, c,
         lag(c, 1) OVER (PARTITION BY status ORDER BY transaction_date ASC NULLS LAST) AS p,
         lag(c, 7) OVER (PARTITION BY status ORDER BY transaction_date ASC NULLS LAST) AS w,
         sum(c) OVER (PARTITION BY status ORDER BY transaction_date ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s,
         count(c) OVER (PARTITION BY status ORDER BY transaction_date ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n
  FROM daily
)
SELECT transaction_date, status, c AS daily_count, p AS prev_day_count, w AS week_ago_count,
       CAST(CAST((200 * s + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS avg_7_days,
       CASE WHEN p > 0 THEN CAST(CAST(sign(c - p) * ((200 * abs(100 * (c - p)) + p) // (2 * p)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS pct_change_vs_yesterday,
       CASE WHEN s > 0 THEN CAST(CAST(sign(c * n - s) * ((200 * abs(100 * (c * n - s)) + s) // (2 * s)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS pct_deviation_from_avg,
       CASE WHEN 10 * c * n > 15 * s THEN 'HIGH_ANOMALY'
            WHEN 10 * c * n > 11 * s THEN 'MODERATE_ANOMALY'
            WHEN 10 * c * n < 8 * s THEN 'LOW_ANOMALY'
            ELSE 'NORMAL' END AS anomaly_flag
FROM framed
ORDER BY transaction_date DESC NULLS FIRST, status ASC NULLS LAST
