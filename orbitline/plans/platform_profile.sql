-- One row per platform: clean name, orbit code and description, first launch and
-- end-of-life dates, country list, known owner agencies and sorted sensor classes.
WITH p AS (
  SELECT *,
         try_cast(satellite_longitude_deg AS DOUBLE) AS lon,
         try_cast(orbit_inclination_deg AS DOUBLE) AS incl,
         CAST(nullif(regexp_extract(orbit_crossing_time, '^([01]?[0-9]|2[0-3]):[0-5][0-9]', 1), '') AS INTEGER) AS hour
  FROM platforms
), q AS (
  SELECT *,
    CASE WHEN lon IS NULL THEN NULL WHEN lon = 0 THEN '0'
         ELSE regexp_replace(CAST(lon AS VARCHAR), '\.0$', '') END AS lon_text,
    CASE WHEN lon < 0 THEN regexp_replace(CAST(abs(lon) AS VARCHAR), '\.0$', '') || ' W'
         WHEN lon > 0 THEN regexp_replace(CAST(lon AS VARCHAR), '\.0$', '') || ' E'
         WHEN lon = 0 THEN '0' END AS pos,
    CASE WHEN strpos(country_names, '{') > 0
         THEN split_part(substr(country_names, strpos(country_names, '{') + 1), '}', 1) END AS inner_text
  FROM p
), base AS (
  SELECT platform_id,
    CASE WHEN strpos(platform_name, ' - Spacecraft') > 0
         THEN substr(platform_name, 1, strpos(platform_name, ' - Spacecraft') - 1)
              || substr(platform_name, strpos(platform_name, ' - Spacecraft') + 13)
         ELSE platform_name END AS satellite,
    CASE WHEN orbit_type IS NULL THEN 'TBD'
         WHEN orbit_type = 'Geostationary' THEN coalesce(lon_text, 'TBD')
         WHEN orbit_type = 'Sun-synchronous' THEN
           CASE WHEN hour IS NULL THEN 'SS NA' WHEN hour < 9 THEN 'SS Early AM'
                WHEN hour < 12 THEN 'SS Mid AM' ELSE 'SS PM' END
         WHEN orbit_type = 'Drifting' THEN
           CASE WHEN incl IS NULL THEN 'TBD' WHEN incl < 30 THEN 'SS Drift Low Incl' ELSE 'SS Drifting' END
         ELSE orbit_type END AS orbit_code,
    CASE WHEN orbit_type = 'Sun-synchronous' THEN
           CASE WHEN orbit_crossing_time IS NULL AND sun_side_equatorial_crossing_mode IS NULL
                THEN 'Sun-synchronous'
                ELSE 'Sun-synchronous (' || coalesce(orbit_crossing_time, 'NA') || ' '
                     || coalesce(sun_side_equatorial_crossing_mode, 'NA') || ')' END
         WHEN orbit_type = 'Geostationary' THEN
           CASE WHEN pos IS NULL THEN 'Geostationary' ELSE 'Geostationary (' || pos || ')' END
         WHEN orbit_type = 'Drifting' THEN 'Drifting (' || coalesce(orbit_inclination_deg, 'NA') || ')'
         ELSE orbit_type END AS orbit_description,
    CASE WHEN list_count(list_filter(string_split(replace(inner_text, '"', ''), ','), lambda x: trim(x) <> '')) > 0
         THEN replace(replace(inner_text, '"', ''), ',', ', ') END AS countries
  FROM q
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
), owners AS (
  SELECT platform_id, platform_poh_id,
         nullif(CASE WHEN level_2_short_name IS NULL THEN 'NA (NA)'
                     WHEN level_2_short_name = 'NASA' THEN coalesce(level_2_name, 'NA') || ' (' || level_2_short_name || ')'
                     ELSE coalesce(level_3_name, 'NA') || ' (' || coalesce(level_3_short_name, 'NA') || ')' END, 'NONE (NA)') AS label
  FROM platform_orgs WHERE poh_affiliation_type IS NOT NULL AND poh_affiliation_type <> 'PLATFORM OPERATOR'
), agencies AS (
  SELECT o.platform_id,
         coalesce((SELECT string_agg(label, ', ' ORDER BY first_seen)
                   FROM (SELECT label, min(platform_poh_id) AS first_seen FROM owners k
                         WHERE k.platform_id = o.platform_id AND k.label IS NOT NULL GROUP BY label)), '') AS agencies_known
  FROM (SELECT DISTINCT platform_id FROM owners) o
), sec AS (
  SELECT platform_id,
         CASE WHEN strpos(platform_deployment_plans, 'CGMS Information - ') > 0
              THEN regexp_extract(platform_deployment_plans, '(?s)^.*CGMS Information - (.*)$', 1)
              ELSE platform_deployment_plans END AS section
  FROM platforms WHERE platform_deployment_plans IS NOT NULL
), slots AS (
  SELECT platform_id, unnest(string_split(section, '|')[1:4]) AS slot FROM sec
), vals AS (
  SELECT platform_id, ltrim(split_part(slot, ':', 2), E' \t\r\n') AS value
  FROM slots WHERE split_part(slot, ':', 1) = 'Sensors'
), classes AS (
  SELECT DISTINCT platform_id, sensor
  FROM (SELECT platform_id, unnest(string_split(value, '; ')) AS sensor FROM vals)
  WHERE sensor <> ''
), sensors AS (
  SELECT platform_id, list_sort(list(sensor)) AS sensors FROM classes GROUP BY platform_id
)
SELECT b.platform_id, b.satellite, b.orbit_code, b.orbit_description, l.launch_date, l.eol_date,
       b.countries, a.agencies_known, coalesce(s.sensors, CAST([] AS VARCHAR[])) AS sensors
FROM base b
LEFT JOIN life l USING (platform_id)
LEFT JOIN agencies a USING (platform_id)
LEFT JOIN sensors s USING (platform_id)
