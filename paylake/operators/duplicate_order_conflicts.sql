-- Order ids sent on several lines whose raw values disagree (NULL equals NULL).
WITH l AS (SELECT DISTINCT file_name, line_no, order_id, user_id, amount, ts, status FROM txn_landing),
k AS (
  SELECT TRY_CAST(trim(order_id, ' ') AS BIGINT) AS oid, user_id, amount, ts, status
  FROM l WHERE regexp_full_match(trim(order_id, ' '), '[+-]?[0-9]+')
)
SELECT oid AS order_id, count(*) AS lines,
       count(DISTINCT struct_pack(u := user_id, a := amount, t := ts, s := status)) AS versions
FROM k WHERE oid IS NOT NULL GROUP BY oid
HAVING count(DISTINCT struct_pack(u := user_id, a := amount, t := ts, s := status)) >= 2
