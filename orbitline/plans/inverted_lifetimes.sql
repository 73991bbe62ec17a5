-- Platforms whose first end-of-life date precedes their first launch date.
WITH firsts AS (
  SELECT platform_id, date_type,
         CAST(try_strptime(nullif(regexp_extract(date, '^(\d{1,2})-(\d{1,2})-(\d{4})', 0), ''), '%m-%d-%Y') AS DATE) AS d,
         row_number() OVER (PARTITION BY platform_id, date_type ORDER BY platform_date_id) AS rn
  FROM platform_dates WHERE date_type IN ('Date Launched', 'Date End of Life (EOL)')
), life AS (
  SELECT platform_id,
         max(CASE WHEN date_type = 'Date Launched' THEN d END) AS launch_date,
         max(CASE WHEN date_type = 'Date End of Life (EOL)' THEN d END) AS eol_date
  FROM firsts WHERE rn = 1 GROUP BY platform_id
)
SELECT l.platform_id, p.platform_acronym, l.launch_date, l.eol_date,
       CAST(l.launch_date - l.eol_date AS INTEGER) AS days
FROM life l LEFT JOIN platforms p ON p.platform_id = l.platform_id
WHERE l.eol_date < l.launch_date
