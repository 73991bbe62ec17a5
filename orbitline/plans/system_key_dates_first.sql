-- First key date per observing system and date type, by lowest system_date_id.
WITH ranked AS (
  SELECT system_id, date_type, system_date_id, date,
         row_number() OVER (PARTITION BY system_id, date_type ORDER BY system_date_id) AS rn,
         count(*) OVER (PARTITION BY system_id, date_type) AS rows
  FROM system_dates
)
SELECT system_id, date_type, system_date_id AS first_id, date AS date_text,
       CAST(try_strptime(nullif(regexp_extract(date, '^(\d{1,2})-(\d{1,2})-(\d{4})', 0), ''), '%m-%d-%Y') AS DATE) AS date,
       rows
FROM ranked WHERE rn = 1
