-- Each status's share of the day's rows.
WITH g AS (SELECT CAST(ts AS DATE) AS transaction_date, status, count(*) AS transactions FROM txn_store GROUP BY 1, 2)
SELECT transaction_date, status, transactions,
       sum(transactions) OVER (PARTITION BY transaction_date) AS day_total,
       CAST(transactions AS DOUBLE) / sum(transactions) OVER (PARTITION BY transaction_date) AS share
FROM g
