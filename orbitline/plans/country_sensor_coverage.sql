-- Distinct platforms per country, sensor class and year 2022-2040 they fly.
WITH t AS (
  SELECT platform_id,
         CASE WHEN strpos(country_names, '{') > 0
              THEN split_part(substr(country_names, strpos(country_names, '{') + 1), '}', 1) END AS inner_text
  FROM platforms
), countries AS (
  SELECT DISTINCT platform_id, trim(piece) AS country
  FROM (SELECT platform_id, unnest(string_split(replace(inner_text, '"', ''), ',')) AS piece
        FROM t WHERE inner_text IS NOT NULL)
  WHERE trim(piece) <> ''
), s AS (
  SELECT platform_id,
         CASE WHEN strpos(platform_deployment_plans, 'CGMS Information - ') > 0
              THEN regexp_extract(platform_deployment_plans, '(?s)^.*CGMS Information - (.*)$', 1)
              ELSE platform_deployment_plans END AS section
  FROM platforms WHERE platform_deployment_plans IS NOT NULL
), slots AS (
  SELECT platform_id, unnest(string_split(section, '|')[1:4]) AS slot FROM s
), vals AS (
  SELECT platform_id, ltrim(split_part(slot, ':', 2), E' \t\r\n') AS value
  FROM slots WHERE split_part(slot, ':', 1) = 'Sensors'
), classes AS (
  SELECT DISTINCT platform_id, sensor
  FROM (SELECT platform_id, unnest(string_split(value, '; ')) AS sensor FROM vals)
  WHERE sensor <> ''
), firsts AS (
  SELECT platform_id, date_type,
         CAST(try_strptime(nullif(regexp_extract(date, '^(\d{1,2})-(\d{1,2})-(\d{4})', 0), ''), '%m-%d-%Y') AS DATE) AS d,
         row_number() OVER (PARTITION BY platform_id, date_type ORDER BY platform_date_id) AS rn
  FROM platform_dates WHERE date_type IN ('Date Launched', 'Date End of Life (EOL)')
), life AS (
  SELECT platform_id,
         max(CASE WHEN date_type = 'Date Launched' THEN d END) AS launch_date,
         max(CASE WHEN date_type = 'Date End of Life (EOL)' THEN d END) AS eol_date
  FROM firsts WHERE rn = 1 GROUP BY platform_id
), years AS (SELECT CAST(range AS INTEGER) AS year FROM range(2022, 2041)),
flying AS (
  SELECT l.platform_id, y.year
  FROM life l, years y
  WHERE l.launch_date IS NOT NULL AND l.eol_date IS NOT NULL
    AND year(l.launch_date) <= y.year
    AND (CASE WHEN month(l.launch_date) = 2 AND day(l.launch_date) = 29
                   AND NOT ((y.year % 4 = 0 AND y.year % 100 <> 0) OR y.year % 400 = 0)
              THEN make_date(y.year, 3, 1)
              ELSE make_date(y.year, month(l.launch_date), day(l.launch_date)) END) <= l.eol_date
)
SELECT c.country, k.sensor, f.year, count(DISTINCT c.platform_id) AS platforms
FROM countries c
JOIN classes k ON k.platform_id = c.platform_id
JOIN flying f ON f.platform_id = c.platform_id
GROUP BY c.country, k.sensor, f.year
