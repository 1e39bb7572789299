-- Per user and day: rows, exact amount and rows whose status is exactly 'failed'.
SELECT user_id, CAST(ts AS DATE) AS transaction_date, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       count(*) FILTER (WHERE status = 'failed') AS failed
FROM txn_store GROUP BY 1, 2
