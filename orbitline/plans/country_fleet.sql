-- Live satellite platforms of the country Zhenlan, with dates and first three agencies.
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
SELECT system_name, system_acronym, platform_id, platform_name, platform_acronym, platform_life_cycle_phase, country_names, orbit_class, launch_date, eol_date, agencies FROM fleet
