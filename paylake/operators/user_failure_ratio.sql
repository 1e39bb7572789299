-- Per user: lifetime rows, exact 'failed' rows and their share.
SELECT user_id, count(*) AS transactions,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       CAST(count(*) FILTER (WHERE status = 'failed') AS DOUBLE) / count(*) AS failure_ratio
FROM txn_store GROUP BY user_id
