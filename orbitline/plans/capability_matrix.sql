-- Capability matrix: one row per coordination-group satellite (platform name
-- without its spacecraft suffix) over in-scope platforms that are not failed,
-- retired or degraded.  Lists keep distinct values in platform order; a list
-- with no value is null.  Marks cover every Sensors slot of the first five.
WITH cgms_systems AS (
  SELECT ns.system_id FROM network_systems ns
  JOIN networks n ON n.network_id = ns.network_id
  JOIN systems s ON s.system_id = ns.system_id
  WHERE n.network_acronym = 'CGMS' AND strpos(s.system_type, 'Satellite') > 0
), owner_rows AS (
  SELECT * FROM platform_orgs
  WHERE poh_affiliation_type IS NOT NULL AND poh_affiliation_type <> 'PLATFORM OPERATOR'
), element_state AS (
  SELECT pe.platform_id,
         max(CASE WHEN e.sensing_element_type IS NULL OR e.sensing_element_type NOT IN ('Failed', 'Degraded')
                  THEN 1 ELSE 0 END) AS k
  FROM platform_elements pe LEFT JOIN elements e ON e.sensing_element_id = pe.sensing_element_id
  GROUP BY pe.platform_id
), scope AS (
  SELECT p.* FROM platforms p
  WHERE strpos(p.platform_deployment_plans, 'CGMS') > 0
    AND (p.platform_life_cycle_phase IS NULL OR p.platform_life_cycle_phase NOT IN ('Failed', 'Retired', 'Degraded'))
    AND p.platform_id IN (SELECT sp.platform_id FROM system_platforms sp WHERE sp.system_id IN (SELECT system_id FROM cgms_systems))
    AND p.platform_id IN (SELECT platform_id FROM owner_rows)
    AND NOT EXISTS (SELECT 1 FROM element_state x WHERE x.platform_id = p.platform_id AND x.k = 0)
), sec AS (
  SELECT platform_id,
         CASE WHEN strpos(platform_deployment_plans, 'CGMS Information - ') > 0
              THEN regexp_extract(platform_deployment_plans, '(?s)^.*CGMS Information - (.*)$', 1)
              ELSE platform_deployment_plans END AS section
  FROM scope
), slots AS (
  SELECT platform_id, slot, n
  FROM (SELECT platform_id, unnest(string_split(section, '|')[1:5]) AS slot,
               generate_subscripts(string_split(section, '|')[1:5], 1) AS n FROM sec)
), kv AS (
  SELECT platform_id, n, split_part(slot, ':', 1) AS key,
         CASE WHEN strpos(slot, ':') > 0 THEN ltrim(split_part(slot, ':', 2), E' \t\r\n') END AS value
  FROM slots
), firsts AS (
  SELECT platform_id, key, nullif(arg_min_null(value, n), '') AS value FROM kv GROUP BY platform_id, key
), classes AS (
  SELECT DISTINCT platform_id, sensor
  FROM (SELECT platform_id, unnest(string_split(value, '; ')) AS sensor FROM kv WHERE key = 'Sensors')
  WHERE sensor <> ''
), orbit_pos AS (
  SELECT *, try_cast(satellite_longitude_deg AS DOUBLE) AS lon FROM scope
), base AS (
  SELECT q.platform_id, q.platform_acronym,
         CASE WHEN strpos(q.platform_name, ' - Spacecraft') > 0
              THEN substr(q.platform_name, 1, strpos(q.platform_name, ' - Spacecraft') - 1)
                   || substr(q.platform_name, strpos(q.platform_name, ' - Spacecraft') + 13)
              ELSE q.platform_name END AS satellite,
         coalesce(nullif(replace(replace(
           CASE WHEN strpos(q.country_names, '{') > 0
                THEN split_part(substr(q.country_names, strpos(q.country_names, '{') + 1), '}', 1) END,
           '"', ''), ',', ', '), ''), 'NA') AS countries,
         CASE WHEN q.orbit_type = 'Sun-synchronous' THEN
                CASE WHEN q.orbit_crossing_time IS NULL AND q.sun_side_equatorial_crossing_mode IS NULL
                     THEN 'Sun-synchronous'
                     ELSE 'Sun-synchronous (' || coalesce(q.orbit_crossing_time, 'NA') || ' '
                          || coalesce(q.sun_side_equatorial_crossing_mode, 'NA') || ')' END
              WHEN q.orbit_type = 'Geostationary' THEN
                CASE WHEN q.lon < 0 THEN 'Geostationary (' || regexp_replace(CAST(abs(q.lon) AS VARCHAR), '\.0$', '') || ' W)'
                     WHEN q.lon > 0 THEN 'Geostationary (' || regexp_replace(CAST(q.lon AS VARCHAR), '\.0$', '') || ' E)'
                     WHEN q.lon = 0 THEN 'Geostationary (0)'
                     ELSE 'Geostationary' END
              WHEN q.orbit_type = 'Drifting' THEN 'Drifting (' || coalesce(q.orbit_inclination_deg, 'NA') || ')'
              ELSE q.orbit_type END AS orbit,
         (SELECT value FROM firsts f WHERE f.platform_id = q.platform_id AND f.key = 'Instrument Types') AS instrument_types,
         (SELECT value FROM firsts f WHERE f.platform_id = q.platform_id AND f.key = 'Is data currently usable') AS usable,
         (SELECT value FROM firsts f WHERE f.platform_id = q.platform_id AND f.key = 'If no, by what date') AS usable_by
  FROM orbit_pos q
), owners AS (
  SELECT platform_id, platform_poh_id,
         coalesce(nullif(CASE WHEN level_2_short_name IS NULL THEN 'NA (NA)'
                              WHEN level_2_short_name = 'NASA' THEN coalesce(level_2_name, 'NA') || ' (' || level_2_short_name || ')'
                              ELSE coalesce(level_3_name, 'NA') || ' (' || coalesce(level_3_short_name, 'NA') || ')' END,
                         'NONE (NA)'), 'NA') AS label
  FROM owner_rows
), dates AS (
  SELECT platform_id, platform_date_id, date_type,
         strftime(CAST(try_strptime(nullif(regexp_extract(date, '^(\d{1,2})-(\d{1,2})-(\d{4})', 0), ''), '%m-%d-%Y') AS DATE), '%Y-%m-%d') AS d
  FROM platform_dates WHERE date_type IN ('Date Launched', 'Date End of Life (EOL)')
), items AS (
  -- (satellite, column, value, platform order, order within platform)
  SELECT satellite, 'countries' AS col, countries AS v, platform_id AS o1, 0 AS o2 FROM base
  UNION ALL SELECT b.satellite, 'sensors', nullif(e.sensing_element_acronym, 'NA'), b.platform_id, pe.platform_sensing_element_id
            FROM base b JOIN platform_elements pe USING (platform_id) JOIN elements e USING (sensing_element_id)
            WHERE e.sensing_element_type IS NULL OR e.sensing_element_type NOT IN ('Failed', 'Degraded')
  UNION ALL SELECT satellite, 'instrument_types', instrument_types, platform_id, 0 FROM base
  UNION ALL SELECT satellite, 'orbit', orbit, platform_id, 0 FROM base
  UNION ALL SELECT b.satellite, 'agencies', o.label, b.platform_id, o.platform_poh_id
            FROM base b JOIN owners o USING (platform_id)
  UNION ALL SELECT b.satellite, CASE WHEN d.date_type = 'Date Launched' THEN 'launch_dates' ELSE 'end_of_life' END,
                   d.d, b.platform_id, d.platform_date_id
            FROM base b JOIN dates d USING (platform_id)
), firsts_in_list AS (
  SELECT satellite, col, v, min(o1) AS o1 FROM items WHERE v IS NOT NULL GROUP BY satellite, col, v
), lists AS (
  SELECT f.satellite, f.col, nullif(string_agg(f.v, ', ' ORDER BY f.o1, f.o2, f.v), '') AS listed
  FROM (SELECT i.satellite, i.col, i.v, i.o1, min(i.o2) AS o2
        FROM items i JOIN firsts_in_list x
          ON i.satellite IS NOT DISTINCT FROM x.satellite AND i.col = x.col AND i.v = x.v AND i.o1 = x.o1
        GROUP BY i.satellite, i.col, i.v, i.o1) f
  GROUP BY f.satellite, f.col
), grouped AS (
  SELECT satellite,
         arg_min_null(platform_acronym, platform_id) AS platform_acronym,
         arg_min_null(usable, platform_id) AS usable,
         arg_min_null(usable_by, platform_id) AS usable_by,
         (SELECT list(DISTINCT c.sensor) FROM classes c JOIN base b2 USING (platform_id)
          WHERE b2.satellite IS NOT DISTINCT FROM b.satellite) AS classes
  FROM base b GROUP BY satellite
)
SELECT g.satellite, g.platform_acronym,
       (SELECT listed FROM lists l WHERE l.satellite IS NOT DISTINCT FROM g.satellite AND l.col = 'countries') AS countries,
       (SELECT listed FROM lists l WHERE l.satellite IS NOT DISTINCT FROM g.satellite AND l.col = 'agencies') AS agencies,
       (SELECT listed FROM lists l WHERE l.satellite IS NOT DISTINCT FROM g.satellite AND l.col = 'sensors') AS sensors,
       (SELECT listed FROM lists l WHERE l.satellite IS NOT DISTINCT FROM g.satellite AND l.col = 'instrument_types') AS instrument_types,
       (SELECT listed FROM lists l WHERE l.satellite IS NOT DISTINCT FROM g.satellite AND l.col = 'orbit') AS orbit,
       (SELECT listed FROM lists l WHERE l.satellite IS NOT DISTINCT FROM g.satellite AND l.col = 'launch_dates') AS launch_dates,
       (SELECT listed FROM lists l WHERE l.satellite IS NOT DISTINCT FROM g.satellite AND l.col = 'end_of_life') AS end_of_life,
       g.usable, g.usable_by,
       CASE WHEN list_contains(g.classes, 'Microwave Sounder') THEN 'X' END AS s01,
       CASE WHEN list_contains(g.classes, 'Hyperspectral Infrared Sounder') THEN 'X' END AS s02,
       CASE WHEN list_contains(g.classes, 'Radio Occultation') THEN 'X' END AS s03,
       CASE WHEN list_contains(g.classes, 'Multi-purpose Meteorological Imager GEO') THEN 'X' END AS s04,
       CASE WHEN list_contains(g.classes, 'Multi-purpose Meteorological Imager LEO') THEN 'X' END AS s05,
       CASE WHEN list_contains(g.classes, 'Multi-viewing, Multi-channel, Multi-polarisation imager') THEN 'X' END AS s06,
       CASE WHEN list_contains(g.classes, 'Lightning Mapper') THEN 'X' END AS s07,
       CASE WHEN list_contains(g.classes, 'Broadband Short/Long Wave Radiometer') THEN 'X' END AS s08,
       CASE WHEN list_contains(g.classes, 'Visible/UV Radiometer') THEN 'X' END AS s09,
       CASE WHEN list_contains(g.classes, 'UV Limb Spectrometer') THEN 'X' END AS s10,
       CASE WHEN list_contains(g.classes, 'SWIR Imaging Spectrometer') THEN 'X' END AS s11,
       CASE WHEN list_contains(g.classes, 'Precipitation Radar') THEN 'X' END AS s12,
       CASE WHEN list_contains(g.classes, 'Microwave Imager') THEN 'X' END AS s13,
       CASE WHEN list_contains(g.classes, 'Narrow Band Visible & Near Infrared Imager') THEN 'X' END AS s14,
       CASE WHEN list_contains(g.classes, 'Radar Altimetry') THEN 'X' END AS s15,
       CASE WHEN list_contains(g.classes, 'Scatterometer') THEN 'X' END AS s16,
       CASE WHEN list_contains(g.classes, 'Sub-Millimeter Ice Cloud Imager') THEN 'X' END AS s17,
       CASE WHEN list_contains(g.classes, 'Synthetic Aperture Radar') THEN 'X' END AS s18,
       CASE WHEN list_contains(g.classes, 'High Resolution Optical Imager') THEN 'X' END AS s19,
       CASE WHEN list_contains(g.classes, 'Coronograph') THEN 'X' END AS s20,
       CASE WHEN list_contains(g.classes, 'EUV Imager') THEN 'X' END AS s21,
       CASE WHEN list_contains(g.classes, 'X-ray Spectrograph') THEN 'X' END AS s22,
       CASE WHEN list_contains(g.classes, 'Energetic Particle Sensor LEO & L1') THEN 'X' END AS s23,
       CASE WHEN list_contains(g.classes, 'Energetic Particle Sensor GEO - Low energy electrons and protons') THEN 'X' END AS s24,
       CASE WHEN list_contains(g.classes, 'Energetic Particle Sensor GEO - High energy electrons and protons') THEN 'X' END AS s25,
       CASE WHEN list_contains(g.classes, 'Energetic Particle Sensor GEO - Very high energy protons') THEN 'X' END AS s26,
       CASE WHEN list_contains(g.classes, 'Energetic Particle Sensor GEO - Energetic heavy ions') THEN 'X' END AS s27,
       CASE WHEN list_contains(g.classes, 'Magnetometer') THEN 'X' END AS s28,
       CASE WHEN list_contains(g.classes, 'Plasma Analyzer') THEN 'X' END AS s29
FROM grouped g
