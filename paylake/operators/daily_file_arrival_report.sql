-- Per expected day and kind: expected files and how many are ok, too small or missing.
WITH v AS (
  SELECT CAST(m.expected_at AS DATE) AS expected_date, m.kind,
         CASE WHEN f.size_bytes IS NULL OR f.size_bytes = 0 THEN 'missing_or_empty'
              WHEN f.size_bytes < CAST(m.min_size_kb AS BIGINT) * 1024 THEN 'too_small'
              ELSE 'ok' END AS verdict
  FROM batch_manifest m LEFT JOIN file_listing f USING (path)
)
SELECT expected_date, kind, count(*) AS expected,
       count(*) FILTER (WHERE verdict = 'ok') AS ok,
       count(*) FILTER (WHERE verdict = 'too_small') AS too_small,
       count(*) FILTER (WHERE verdict = 'missing_or_empty') AS missing_or_empty
FROM v GROUP BY 1, 2
