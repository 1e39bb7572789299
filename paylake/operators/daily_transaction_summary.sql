-- Daily count, exact total, mean rounded half up to 6 places, distinct users per day and status.
WITH g AS (
  SELECT CAST(ts AS DATE) AS transaction_date, status,
         count(*) AS n,
         CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
         CAST(sum(amount) * 100 AS HUGEINT) AS cents,
         count(DISTINCT user_id) AS unique_users
  FROM txn_store
  GROUP BY 1, 2
)
SELECT transaction_date, status, n AS transaction_count, total_amount,
       CAST(CAST(sign(cents) * ((2 * abs(cents) * 10000 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS avg_amount,
       unique_users
FROM g
ORDER BY transaction_date DESC NULLS FIRST, status ASC NULLS LAST
