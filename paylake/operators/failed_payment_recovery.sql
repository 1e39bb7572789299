WITH waits AS (
  SELECT f.order_id, f.ts, f.amount,
         (SELECT min(c.ts) FROM txn_store c
          WHERE c.user_id = f.user_id AND c.status = 'completed'
            AND c.ts > f.ts AND c.ts <= f.ts + INTERVAL 24 HOUR) AS made_good
  FROM txn_store f
  WHERE f.status = 'failed' AND f.ts IS NOT NULL
)
SELECT CAST(ts AS DATE) AS transaction_date,
       count(*) AS failed,
       count(made_good) AS recovered,
       CAST(sum(amount) AS DECIMAL(20,2)) AS failed_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE made_good IS NULL), 0) AS DECIMAL(20,2)) AS lost_amount,
       avg(date_diff('microsecond', ts, made_good) / 1e6) AS avg_recovery_seconds
FROM waits
GROUP BY CAST(ts AS DATE)
