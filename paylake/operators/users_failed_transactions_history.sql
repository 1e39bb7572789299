-- For every date of the table, users with more than three 'failed' rows in the eight dates ending that day.
WITH dates AS (SELECT DISTINCT CAST(ts AS DATE) AS d FROM txn_store WHERE ts IS NOT NULL)
SELECT d AS as_of_date, t.user_id, count(*) AS failed_transactions
FROM dates
JOIN txn_store t
  ON t.status = 'failed'
 AND t.ts >= CAST(d - INTERVAL 7 DAY AS TIMESTAMP)
 AND t.ts < CAST(d + INTERVAL 1 DAY AS TIMESTAMP)
GROUP BY d, t.user_id
HAVING count(*) > 3
