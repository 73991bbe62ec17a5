-- The wide table: full joins of networks and systems, left joins of the rest, then filters.
SELECT n.network_acronym, s.system_name, s.system_acronym, s.system_type,
       sp.platform_id, p.platform_name, p.platform_acronym, p.platform_life_cycle_phase,
       p.platform_deployment_plans, p.orbit_type, p.orbit_crossing_time,
       p.satellite_longitude_deg, p.orbit_inclination_deg,
       nullif(replace(replace(CASE WHEN strpos(p.country_names, '{') > 0
                                   THEN split_part(substr(p.country_names, strpos(p.country_names, '{') + 1), '}', 1) END,
                              '"', ''), ',', ', '), '') AS country,
       o.poh_affiliation_type,
       nullif(CASE WHEN o.level_2_short_name IS NULL THEN 'NA (NA)'
                   WHEN o.level_2_short_name = 'NASA'
                     THEN coalesce(o.level_2_name, 'NA') || ' (' || o.level_2_short_name || ')'
                   ELSE coalesce(o.level_3_name, 'NA') || ' (' || coalesce(o.level_3_short_name, 'NA') || ')'
              END, 'NONE (NA)') AS owner_name,
       d.date_type,
       CAST(try_strptime(nullif(regexp_extract(d.date, '^(\d{1,2})-(\d{1,2})-(\d{4})', 0), ''), '%m-%d-%Y') AS DATE) AS date,
       e.sensing_element_name, e.sensing_element_acronym, e.sensing_element_type
FROM networks n
FULL JOIN network_systems ns ON ns.network_id = n.network_id
FULL JOIN systems s ON s.system_id = ns.system_id
LEFT JOIN system_platforms sp ON sp.system_id = s.system_id
LEFT JOIN platforms p ON p.platform_id = sp.platform_id
LEFT JOIN platform_orgs o ON o.platform_id = sp.platform_id
LEFT JOIN platform_dates d ON d.platform_id = sp.platform_id
LEFT JOIN platform_elements pe ON pe.platform_id = sp.platform_id
LEFT JOIN elements e ON e.sensing_element_id = pe.sensing_element_id
WHERE s.system_type LIKE '%Satellite%'
  AND (d.date_type IS NULL OR d.date_type NOT IN ('Date Full Operating Capability (FOC)', 'OSC Comment'))
  AND o.poh_affiliation_type IS NOT NULL AND o.poh_affiliation_type <> 'PLATFORM OPERATOR'
  AND (e.sensing_element_type IS NULL OR e.sensing_element_type NOT IN ('Failed', 'Degraded'))
