-- Each manifest row checked against the file listing.
SELECT m.batch_id, m.path, m.kind, f.size_bytes,
       CASE WHEN f.size_bytes IS NULL OR f.size_bytes = 0 THEN 'missing_or_empty'
            WHEN f.size_bytes < CAST(m.min_size_kb AS BIGINT) * 1024 THEN 'too_small'
            ELSE 'ok' END AS verdict
FROM batch_manifest m LEFT JOIN file_listing f USING (path)
