-- The stored table with accepted amendments applied in (requested_at, amendment_id) order.
WITH ok AS (
  SELECT * FROM txn_amendments
  WHERE order_id IN (SELECT order_id FROM txn_store)
    AND NOT ((new_amount IS NOT NULL AND (new_amount < 0 OR new_amount > 2000)) OR coalesce(length(new_status) > 20, false))
), last AS (
  SELECT DISTINCT order_id,
    last_value(new_amount IGNORE NULLS) OVER w AS new_amount,
    last_value(new_status IGNORE NULLS) OVER w AS new_status
  FROM ok
  WINDOW w AS (PARTITION BY order_id ORDER BY requested_at, amendment_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT s.order_id, s.user_id, CAST(coalesce(l.new_amount, s.amount) AS DECIMAL(10,2)) AS amount, s.ts,
       coalesce(l.new_status, s.status) AS status
FROM txn_store s LEFT JOIN last l USING (order_id)
