-- Landed lines whose time lies more than one day before the date in their batch path.
-- Times are read after trimming spaces: a valid date, optionally a clock time with up to six
-- fraction digits, optionally a zone suffix that is ignored; a date alone is midnight.
WITH l AS (SELECT DISTINCT file_name, line_no, trim(ts, ' ') AS t FROM txn_landing),
p AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(t,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(substr(t, 1, 10) || ' ' || coalesce(nullif(regexp_extract(t, '^.{10}[ T]([0-9:.]+)', 1), ''), '00:00:00')
                            AS TIMESTAMP) END AS ts,
         TRY_CAST(nullif(regexp_extract(file_name, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS file_date
  FROM l
)
SELECT file_name, line_no, ts, file_date, CAST(file_date - CAST(ts AS DATE) AS INTEGER) AS days_late
FROM p
WHERE ts IS NOT NULL AND file_date - CAST(ts AS DATE) > 1
