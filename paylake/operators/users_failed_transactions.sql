-- Users with more than three 'failed' rows since midnight seven days before the newest date.
SELECT user_id, count(*) AS failed_transactions
FROM txn_store
WHERE status = 'failed'
  AND ts >= CAST((SELECT max(CAST(ts AS DATE)) FROM txn_store) - INTERVAL 7 DAY AS TIMESTAMP)
GROUP BY user_id
HAVING count(*) > 3
ORDER BY failed_transactions DESC, user_id
