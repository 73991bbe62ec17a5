-- Coverage timeline 2022-2040 of the Zhenlan fleet, all orbits.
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
),
ag AS (
  SELECT platform_id, level_3_short_name || CASE WHEN level_4_short_name IS NULL THEN '' ELSE ' - ' || level_4_short_name END AS agency,
         row_number() OVER (PARTITION BY platform_id ORDER BY platform_poh_id) AS n
  FROM platform_orgs WHERE level_3_short_name IS NOT NULL AND level_3_short_name <> 'CNES'
), agencies AS (
  SELECT platform_id, string_agg(agency, ', ' ORDER BY n) AS agencies FROM ag WHERE n <= 3 GROUP BY platform_id
), fleet AS (
  SELECT DISTINCT s.system_name, s.system_acronym, p.platform_id, p.platform_name, p.platform_acronym,
         p.platform_life_cycle_phase, p.country_names,
         CASE WHEN p.orbit_type IS NULL THEN NULL WHEN p.orbit_type = 'Sun-synchronous' THEN 'SS'
              WHEN p.orbit_type = 'Geostationary' THEN 'Geo' ELSE 'Drift' END AS orbit_class,
         l.launch_date, l.eol_date, a.agencies, sp.system_id
  FROM system_platforms sp
  JOIN systems s ON s.system_id = sp.system_id AND s.system_type LIKE '%Satellite%'
  JOIN platforms p ON p.platform_id = sp.platform_id AND p.country_names LIKE '%Zhenlan%'
  JOIN agencies a ON a.platform_id = p.platform_id
  LEFT JOIN life l ON l.platform_id = p.platform_id
  WHERE p.platform_life_cycle_phase IS NULL OR p.platform_life_cycle_phase NOT IN ('Failed', 'Retired', 'Degraded')
)
,
one AS (
  SELECT platform_acronym AS platform, orbit_class, launch_date, eol_date,
         row_number() OVER (PARTITION BY platform_acronym ORDER BY platform_id) AS rn
  FROM fleet WHERE platform_acronym IS NOT NULL
), years AS (SELECT CAST(range AS INTEGER) AS year FROM range(2022, 2041)),
cells AS (
  SELECT o.*, y.year FROM one o, years y
  WHERE o.rn = 1 AND o.launch_date IS NOT NULL AND o.eol_date IS NOT NULL AND year(o.launch_date) <= y.year
    AND (CASE WHEN month(o.launch_date) = 2 AND day(o.launch_date) = 29
                   AND NOT ((y.year % 4 = 0 AND y.year % 100 <> 0) OR y.year % 400 = 0)
              THEN make_date(y.year, 3, 1)
              ELSE make_date(y.year, month(o.launch_date), day(o.launch_date)) END) <= o.eol_date
), chart AS (
  SELECT platform, orbit_class, eol_date,
       max(CASE WHEN year = 2022 THEN orbit_class END) AS y2022,
       max(CASE WHEN year = 2023 THEN orbit_class END) AS y2023,
       max(CASE WHEN year = 2024 THEN orbit_class END) AS y2024,
       max(CASE WHEN year = 2025 THEN orbit_class END) AS y2025,
       max(CASE WHEN year = 2026 THEN orbit_class END) AS y2026,
       max(CASE WHEN year = 2027 THEN orbit_class END) AS y2027,
       max(CASE WHEN year = 2028 THEN orbit_class END) AS y2028,
       max(CASE WHEN year = 2029 THEN orbit_class END) AS y2029,
       max(CASE WHEN year = 2030 THEN orbit_class END) AS y2030,
       max(CASE WHEN year = 2031 THEN orbit_class END) AS y2031,
       max(CASE WHEN year = 2032 THEN orbit_class END) AS y2032,
       max(CASE WHEN year = 2033 THEN orbit_class END) AS y2033,
       max(CASE WHEN year = 2034 THEN orbit_class END) AS y2034,
       max(CASE WHEN year = 2035 THEN orbit_class END) AS y2035,
       max(CASE WHEN year = 2036 THEN orbit_class END) AS y2036,
       max(CASE WHEN year = 2037 THEN orbit_class END) AS y2037,
       max(CASE WHEN year = 2038 THEN orbit_class END) AS y2038,
       max(CASE WHEN year = 2039 THEN orbit_class END) AS y2039,
       max(CASE WHEN year = 2040 THEN orbit_class END) AS y2040
  FROM cells GROUP BY platform, orbit_class, eol_date
)
SELECT CAST(row_number() OVER (ORDER BY orbit_class IS NULL, translate(lower(orbit_class), '-', chr(1)), orbit_class,
                                   translate(lower(platform), '-', chr(1)), platform, eol_date) AS INTEGER) AS row_rank,
       platform, orbit_class, y2022, y2023, y2024, y2025, y2026, y2027, y2028, y2029, y2030, y2031, y2032, y2033, y2034, y2035, y2036, y2037, y2038, y2039, y2040
FROM chart
