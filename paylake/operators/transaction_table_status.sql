-- Whether the stored table is empty or holds rows, with its row count (the table exists here).
SELECT CASE WHEN count(*) = 0 THEN 'empty' ELSE 'populated' END AS state, count(*) AS row_count FROM txn_store
