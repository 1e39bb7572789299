-- Per transaction batch: lines, loaded or refused, the first reason and rows inserted.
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
, b AS (
  SELECT m.path, min(m.min_size_kb) AS min_size_kb FROM batch_manifest m WHERE m.kind = 'transactions' GROUP BY m.path
), per_file AS (
  SELECT file_name AS path, count(*) AS lines FROM c GROUP BY file_name
), bad AS (
  SELECT DISTINCT file_name AS path FROM r
), o AS (
  SELECT b.path, coalesce(p.lines, 0) AS lines,
         CASE WHEN f.size_bytes IS NULL OR f.size_bytes = 0 THEN 'file_missing_or_empty'
              WHEN f.size_bytes < CAST(b.min_size_kb AS BIGINT) * 1024 THEN 'file_too_small'
              WHEN coalesce(p.lines, 0) = 0 THEN 'no_rows'
              WHEN bad.path IS NOT NULL THEN 'invalid_rows' END AS reason
  FROM b LEFT JOIN file_listing f USING (path) LEFT JOIN per_file p USING (path) LEFT JOIN bad USING (path)
), firsts AS (
  SELECT c.*, row_number() OVER (PARTITION BY c_order_id ORDER BY file_name, line_no) AS k
  FROM c JOIN o ON c.file_name = o.path AND o.reason IS NULL
), ins AS (
  SELECT c_order_id AS order_id, c_user_id AS user_id, c_amount AS amount, c_ts AS ts, status, file_name, line_no
  FROM firsts WHERE k = 1 AND c_order_id NOT IN (SELECT order_id FROM txn_store)
)
SELECT o.path, o.lines, CASE WHEN o.reason IS NULL THEN 'loaded' ELSE 'refused' END AS outcome, o.reason,
       coalesce((SELECT count(*) FROM ins WHERE ins.file_name = o.path), 0) AS rows_inserted
FROM o
