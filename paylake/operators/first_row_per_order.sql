-- For each castable order id: its first line in (file, line) order and the number of lines with it.
WITH l AS (SELECT DISTINCT file_name, line_no, order_id FROM txn_landing),
k AS (
  SELECT file_name, line_no, TRY_CAST(trim(order_id, ' ') AS BIGINT) AS oid
  FROM l WHERE regexp_full_match(trim(order_id, ' '), '[+-]?[0-9]+')
)
SELECT oid AS order_id,
       arg_min(file_name, file_name || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS file_name,
       arg_min(line_no, file_name || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS line_no,
       count(*) AS copies
FROM k WHERE oid IS NOT NULL GROUP BY oid
