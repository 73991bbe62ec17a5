-- Partner-network systems with owners, country and first launch / end-of-life texts.
WITH members AS (
  SELECT DISTINCT n.network_acronym, ns.system_id
  FROM networks n JOIN network_systems ns ON ns.network_id = n.network_id
  WHERE n.network_acronym IN ('IIAD-Interagency', 'IIAD-International')
), d AS (
  SELECT system_id, system_date_id, coalesce(date_type, 'Date Launched') AS t,
         CASE WHEN date = 'TBD' THEN NULL ELSE date END AS text,
         row_number() OVER (PARTITION BY system_id, coalesce(date_type, 'Date Launched') ORDER BY system_date_id) AS rn
  FROM system_dates WHERE date_type IS NULL OR date_type <> 'OSC Comment'
), owners AS (
  SELECT system_id,
         string_agg(CASE WHEN level_3_short_name IS NULL THEN coalesce(nullif(level_3_name, 'NONE'), 'NA')
                         ELSE coalesce(nullif(level_3_name, 'NONE'), 'NA') || ' (' || level_3_short_name || ')' END,
                    ', ' ORDER BY system_poh_id) AS organizations
  FROM system_orgs WHERE poh_affiliation_type = 'OBSERVING SYSTEM OWNER' GROUP BY system_id
)
SELECT m.network_acronym, s.system_id, s.system_name, s.system_acronym, s.system_type,
       s.system_description, s.system_life_cycle_phase,
       replace(CASE WHEN strpos(s.country_names, '{') > 0
                    THEN split_part(substr(s.country_names, strpos(s.country_names, '{') + 1), '}', 1) END, '"', '') AS country,
       o.organizations,
       (SELECT text FROM d WHERE d.system_id = s.system_id AND d.t = 'Date Launched' AND d.rn = 1) AS launch_text,
       (SELECT text FROM d WHERE d.system_id = s.system_id AND d.t = 'Date End of Life (EOL)' AND d.rn = 1) AS eol_text
FROM members m JOIN systems s ON s.system_id = m.system_id
LEFT JOIN owners o ON o.system_id = s.system_id
WHERE s.system_name IS NOT NULL
