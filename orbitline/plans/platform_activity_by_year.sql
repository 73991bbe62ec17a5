-- Platforms flying per year 2022-2040 and orbit code.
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
), years AS (SELECT CAST(range AS INTEGER) AS year FROM range(2022, 2041)),
cov AS (
  SELECT l.platform_id, y.year FROM life l, years y
  WHERE l.launch_date IS NOT NULL AND l.eol_date IS NOT NULL AND year(l.launch_date) <= y.year
    AND (CASE WHEN month(l.launch_date) = 2 AND day(l.launch_date) = 29
                   AND NOT ((y.year % 4 = 0 AND y.year % 100 <> 0) OR y.year % 400 = 0)
              THEN make_date(y.year, 3, 1)
              ELSE make_date(y.year, month(l.launch_date), day(l.launch_date)) END) <= l.eol_date
), p AS (
  SELECT platform_id, orbit_type, try_cast(satellite_longitude_deg AS DOUBLE) AS lon,
         try_cast(orbit_inclination_deg AS DOUBLE) AS incl,
         CAST(nullif(regexp_extract(orbit_crossing_time, '^([01]?[0-9]|2[0-3]):[0-5][0-9]', 1), '') AS INTEGER) AS hour
  FROM platforms
), codes AS (
  SELECT platform_id,
    CASE WHEN orbit_type IS NULL THEN 'TBD'
         WHEN orbit_type = 'Geostationary' THEN coalesce(CASE WHEN lon = 0 THEN '0' ELSE regexp_replace(CAST(lon AS VARCHAR), '\.0$', '') END, 'TBD')
         WHEN orbit_type = 'Sun-synchronous' THEN CASE WHEN hour IS NULL THEN 'SS NA' WHEN hour < 9 THEN 'SS Early AM' WHEN hour < 12 THEN 'SS Mid AM' ELSE 'SS PM' END
         WHEN orbit_type = 'Drifting' THEN CASE WHEN incl IS NULL THEN 'TBD' WHEN incl < 30 THEN 'SS Drift Low Incl' ELSE 'SS Drifting' END
         ELSE orbit_type END AS orbit_code
  FROM p
)
SELECT c.year, k.orbit_code, count(DISTINCT c.platform_id) AS platforms
FROM cov c JOIN codes k ON k.platform_id = c.platform_id
GROUP BY c.year, k.orbit_code
