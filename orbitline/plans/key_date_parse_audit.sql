-- How key-date text parses, per table and date type.
WITH d AS (
  SELECT 'platform_dates' AS table_name, date_type, date FROM platform_dates
  UNION ALL
  SELECT 'system_dates', date_type, date FROM system_dates
), k AS (
  SELECT table_name, date_type,
         CASE WHEN date IS NULL THEN 'null'
              WHEN trim(date) IN ('', 'NA', 'NONE', 'TBD') THEN 'sentinel'
              WHEN try_strptime(nullif(regexp_extract(date, '^(\d{1,2})-(\d{1,2})-(\d{4})', 0), ''), '%m-%d-%Y') IS NOT NULL THEN 'parsed'
              ELSE 'unparsed' END AS kind
  FROM d
)
SELECT table_name, date_type, count(*) AS rows,
       count(*) FILTER (WHERE kind = 'null') AS null_text,
       count(*) FILTER (WHERE kind = 'sentinel') AS sentinel_text,
       count(*) FILTER (WHERE kind = 'parsed') AS parsed,
       count(*) FILTER (WHERE kind = 'unparsed') AS unparsed
FROM k GROUP BY table_name, date_type
