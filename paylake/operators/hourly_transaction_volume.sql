-- Rows and exact amount per clock hour and status.
SELECT date_trunc('hour', ts) AS hour, status, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM txn_store GROUP BY 1, 2
