-- Platforms with two or more end-of-life rows: first and latest date.
WITH eol AS (
  SELECT DISTINCT platform_date_id, platform_id, date FROM platform_dates
  WHERE date_type = 'Date End of Life (EOL)'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY platform_id ORDER BY platform_date_id) AS up,
            row_number() OVER (PARTITION BY platform_id ORDER BY platform_date_id DESC) AS down,
            count(*) OVER (PARTITION BY platform_id) AS n,
            CAST(try_strptime(nullif(regexp_extract(date, '^(\d{1,2})-(\d{1,2})-(\d{4})', 0), ''), '%m-%d-%Y') AS DATE) AS d
  FROM eol
)
SELECT f.platform_id, f.n AS revisions, f.d AS first_eol, l.d AS last_eol,
       CAST(l.d - f.d AS INTEGER) AS extension_days
FROM ranked f JOIN ranked l ON f.platform_id = l.platform_id AND l.down = 1
WHERE f.up = 1 AND f.n >= 2
