-- Years 2022-2040 covered by each platform's lifetime, stepping launch anniversaries.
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
), years AS (SELECT CAST(range AS INTEGER) AS year FROM range(2022, 2041))
SELECT l.platform_id, y.year
FROM life l, years y
WHERE l.launch_date IS NOT NULL AND l.eol_date IS NOT NULL
  AND year(l.launch_date) <= y.year
  AND (CASE WHEN month(l.launch_date) = 2 AND day(l.launch_date) = 29
                 AND NOT ((y.year % 4 = 0 AND y.year % 100 <> 0) OR y.year % 400 = 0)
            THEN make_date(y.year, 3, 1)
            ELSE make_date(y.year, month(l.launch_date), day(l.launch_date)) END) <= l.eol_date
