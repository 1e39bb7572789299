-- Every distinct status text with its count and trimmed lower-case form.
SELECT status, count(*) AS transactions, lower(trim(status, ' ')) AS normalized,
       status <> lower(trim(status, ' ')) AS variant
FROM txn_store GROUP BY status
