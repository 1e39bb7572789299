-- Amount histogram per status in buckets of 100.
SELECT status, CAST(floor(amount / 100) * 100 AS INTEGER) AS bucket_start, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM txn_store GROUP BY 1, 2
