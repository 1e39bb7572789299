-- Landed lines re-sending a stored order with other values, and which columns differ
-- (NULL equals NULL; raw text that does not cast counts as different).
-- Landed lines (copies once) cast by name: ids are trimmed signed 64-bit integers, amounts
-- plain decimal numerals rounded half away from zero to 2 places below 10^8, times a valid
-- date with optional clock, up to six fraction digits and an ignored zone suffix.
WITH l AS (
  SELECT DISTINCT file_name, line_no, order_id, user_id, amount, ts, status FROM txn_landing
), c AS (
  SELECT l.*,
    CASE WHEN regexp_full_match(trim(order_id, ' '), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(order_id, ' ') AS BIGINT) END AS c_order_id,
    CASE WHEN regexp_full_match(trim(user_id, ' '), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(user_id, ' ') AS BIGINT) END AS c_user_id,
    CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(10,2)) END AS c_amount,
    CASE WHEN regexp_full_match(trim(ts, ' '),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(substr(trim(ts, ' '), 1, 10) || ' ' ||
                       coalesce(nullif(regexp_extract(trim(ts, ' '), '^.{10}[ T]([0-9:.]+)', 1), ''), '00:00:00')
                       AS TIMESTAMP) END AS c_ts
  FROM l
), r AS (
  SELECT file_name, line_no, 'null_order_id' AS rule, CAST(NULL AS VARCHAR) AS raw_value FROM c WHERE order_id IS NULL
  UNION ALL SELECT file_name, line_no, 'null_user_id', NULL FROM c WHERE user_id IS NULL
  UNION ALL SELECT file_name, line_no, 'null_amount', NULL FROM c WHERE amount IS NULL
  UNION ALL SELECT file_name, line_no, 'bad_order_id', order_id FROM c WHERE order_id IS NOT NULL AND c_order_id IS NULL
  UNION ALL SELECT file_name, line_no, 'bad_user_id', user_id FROM c WHERE user_id IS NOT NULL AND c_user_id IS NULL
  UNION ALL SELECT file_name, line_no, 'bad_amount', amount FROM c WHERE amount IS NOT NULL AND c_amount IS NULL
  UNION ALL SELECT file_name, line_no, 'amount_out_of_range', amount FROM c WHERE c_amount < 0 OR c_amount > 2000
  UNION ALL SELECT file_name, line_no, 'bad_ts', ts FROM c WHERE ts IS NOT NULL AND c_ts IS NULL
  UNION ALL SELECT file_name, line_no, 'long_status', status FROM c WHERE length(status) > 20
)
, d AS (
  SELECT c.file_name, c.line_no, c.c_order_id AS order_id,
         list_filter([
           CASE WHEN (c.user_id IS NOT NULL AND c.c_user_id IS NULL) OR c.c_user_id IS DISTINCT FROM s.user_id THEN 'user_id' END,
           CASE WHEN (c.amount IS NOT NULL AND c.c_amount IS NULL) OR c.c_amount IS DISTINCT FROM s.amount THEN 'amount' END,
           CASE WHEN (c.ts IS NOT NULL AND c.c_ts IS NULL) OR c.c_ts IS DISTINCT FROM s.ts THEN 'ts' END,
           CASE WHEN c.status IS DISTINCT FROM s.status THEN 'status' END
         ], lambda x: x IS NOT NULL) AS differing_columns
  FROM c JOIN txn_store s ON c.c_order_id = s.order_id
)
SELECT file_name, line_no, order_id, differing_columns FROM d WHERE len(differing_columns) > 0
