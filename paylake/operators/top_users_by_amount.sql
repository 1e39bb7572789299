-- The ten users with the largest exact 'completed' total, ties by user id.
WITH t AS (
  SELECT user_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount, count(*) AS transactions
  FROM txn_store WHERE status = 'completed' GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, user_id) AS INTEGER) AS rank, user_id, total_amount, transactions
FROM t
QUALIFY rank <= 10
ORDER BY rank
