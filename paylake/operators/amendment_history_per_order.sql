-- Per stored order with amendments: counts of accepted and rejected ones and the last accepted time.
WITH a AS (
  SELECT order_id, requested_at,
         (new_amount IS NOT NULL AND (new_amount < 0 OR new_amount > 2000))
         OR coalesce(length(new_status) > 20, false) AS rejected
  FROM txn_amendments
  WHERE order_id IN (SELECT order_id FROM txn_store)
)
SELECT order_id, count(*) AS amendments,
       count(*) FILTER (WHERE NOT rejected) AS accepted,
       count(*) FILTER (WHERE rejected) AS rejected,
       max(requested_at) FILTER (WHERE NOT rejected) AS last_change
FROM a GROUP BY order_id
