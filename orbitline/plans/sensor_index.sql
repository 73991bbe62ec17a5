-- Sensor classes of the coordination group in chart-list order.
WITH wide AS (
  SELECT sp.platform_id, p.platform_acronym
  FROM networks n
  JOIN network_systems ns ON ns.network_id = n.network_id
  JOIN systems s ON s.system_id = ns.system_id
  JOIN system_platforms sp ON sp.system_id = s.system_id
  JOIN platforms p ON p.platform_id = sp.platform_id
  JOIN platform_orgs o ON o.platform_id = sp.platform_id
  LEFT JOIN platform_elements pe ON pe.platform_id = sp.platform_id
  LEFT JOIN elements e ON e.sensing_element_id = pe.sensing_element_id
  WHERE n.network_acronym = 'CGMS' AND s.system_type LIKE '%Satellite%'
    AND o.poh_affiliation_type IS NOT NULL AND o.poh_affiliation_type <> 'PLATFORM OPERATOR'
    AND (e.sensing_element_type IS NULL OR e.sensing_element_type NOT IN ('Failed', 'Degraded'))
    AND p.platform_acronym IS NOT NULL AND p.platform_deployment_plans LIKE '%CGMS%'
), scope AS (SELECT DISTINCT platform_id, platform_acronym FROM wide),
sec AS (
  SELECT p.platform_id,
         CASE WHEN strpos(platform_deployment_plans, 'CGMS Information - ') > 0
              THEN regexp_extract(platform_deployment_plans, '(?s)^.*CGMS Information - (.*)$', 1)
              ELSE platform_deployment_plans END AS section
  FROM platforms p JOIN scope USING (platform_id)
), slots AS (SELECT platform_id, unnest(string_split(section, '|')[1:4]) AS slot FROM sec),
vals AS (
  SELECT platform_id, ltrim(split_part(slot, ':', 2), E' \t\r\n') AS value
  FROM slots WHERE split_part(slot, ':', 1) = 'Sensors'
), classes AS (
  SELECT DISTINCT platform_id, sensor FROM (SELECT platform_id, unnest(string_split(value, '; ')) AS sensor FROM vals) WHERE sensor <> ''
), orbit AS (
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
         ELSE orbit_type END AS orbit_code,
    CASE WHEN orbit_type IS NULL THEN 'TBD'
         WHEN orbit_type = 'Geostationary' THEN coalesce(CASE WHEN lon = 0 THEN '0' ELSE regexp_replace(CAST(lon AS VARCHAR), '\.0$', '') END, 'TBD')
         WHEN orbit_type = 'Sun-synchronous' THEN 'Sun-synchronous'
         WHEN orbit_type = 'Drifting' THEN CASE WHEN incl IS NULL THEN 'TBD' WHEN incl < 30 THEN 'SS Drift Low Incl' ELSE 'SS Drifting' END
         ELSE orbit_type END AS sun_sync_code,
    CASE WHEN orbit_type = 'Geostationary' THEN lon END AS longitude
  FROM orbit
), members AS (
  SELECT c.sensor, s.platform_acronym AS platform, c.platform_id,
         row_number() OVER (PARTITION BY c.sensor, s.platform_acronym ORDER BY c.platform_id) AS rn
  FROM classes c JOIN scope s USING (platform_id)
), dated AS (
  SELECT m.sensor, m.platform, d.date_type,
         CAST(try_strptime(nullif(regexp_extract(d.date, '^(\d{1,2})-(\d{1,2})-(\d{4})', 0), ''), '%m-%d-%Y') AS DATE) AS d,
         row_number() OVER (PARTITION BY m.sensor, m.platform, d.date_type ORDER BY d.platform_date_id) AS rn
  FROM members m JOIN platform_dates d ON d.platform_id = m.platform_id
  WHERE d.date_type IN ('Date Launched', 'Date End of Life (EOL)')
), lifetimes AS (
  SELECT m.sensor, m.platform, k.orbit_code, k.sun_sync_code, k.longitude,
         (SELECT d FROM dated x WHERE x.sensor = m.sensor AND x.platform = m.platform AND x.date_type = 'Date Launched' AND x.rn = 1) AS launch_date,
         (SELECT d FROM dated x WHERE x.sensor = m.sensor AND x.platform = m.platform AND x.date_type = 'Date End of Life (EOL)' AND x.rn = 1) AS eol_date
  FROM members m JOIN codes k ON k.platform_id = m.platform_id
  WHERE m.rn = 1
), life AS (SELECT * FROM lifetimes WHERE launch_date IS NOT NULL AND eol_date IS NOT NULL),
chart(sensor, sensor_rank) AS (VALUES
  ('Microwave Sounder', 1),
  ('Hyperspectral Infrared Sounder', 2),
  ('Radio Occultation', 3),
  ('Multi-purpose Meteorological Imager GEO', 4),
  ('Multi-purpose Meteorological Imager LEO', 5),
  ('Multi-viewing, Multi-channel, Multi-polarisation imager', 6),
  ('Lightning Mapper', 7),
  ('Broadband Short/Long Wave Radiometer', 8),
  ('Visible/UV Radiometer', 9),
  ('UV Limb Spectrometer', 10),
  ('SWIR Imaging Spectrometer', 11),
  ('Precipitation Radar', 12),
  ('Microwave Imager', 13),
  ('Narrow Band Visible & Near Infrared Imager', 14),
  ('Radar Altimetry', 15),
  ('Scatterometer', 16),
  ('Sub-Millimeter Ice Cloud Imager', 17),
  ('Synthetic Aperture Radar', 18),
  ('High Resolution Optical Imager', 19),
  ('Coronograph', 20),
  ('EUV Imager', 21),
  ('X-ray Spectrograph', 22),
  ('Energetic Particle Sensor LEO & L1', 23),
  ('Energetic Particle Sensor GEO - Low energy electrons and protons', 24),
  ('Energetic Particle Sensor GEO - High energy electrons and protons', 25),
  ('Energetic Particle Sensor GEO - Very high energy protons', 26),
  ('Energetic Particle Sensor GEO - Energetic heavy ions', 27),
  ('Magnetometer', 28),
  ('Plasma Analyzer', 29)),
found AS (SELECT DISTINCT sensor FROM life WHERE sensor <> '')
SELECT CAST(row_number() OVER (ORDER BY c.sensor_rank NULLS LAST, c2.sensor) AS INTEGER) AS row_rank,
       c2.sensor, CAST(c.sensor_rank AS INTEGER) AS sensor_rank
FROM found c2 LEFT JOIN chart c ON c.sensor = c2.sensor
