-- Amendments of stored orders whose new amount lies outside 0..2000.
SELECT a.amendment_id, a.order_id, a.new_amount
FROM txn_amendments a
WHERE a.order_id IN (SELECT order_id FROM txn_store)
  AND a.new_amount IS NOT NULL AND (a.new_amount < 0 OR a.new_amount > 2000)
