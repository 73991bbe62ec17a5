WITH partner AS (
  SELECT DISTINCT s.system_id, s.system_acronym
  FROM networks n JOIN network_systems ns USING (network_id) JOIN systems s USING (system_id)
  WHERE n.network_acronym IN ('IIAD-Interagency', 'IIAD-International') AND s.system_name IS NOT NULL
), dated AS (
  SELECT DISTINCT 'system' AS level, system_id AS entity_id, system_acronym AS acronym, system_date_id AS id, date_type, date
  FROM partner JOIN system_dates USING (system_id)
  UNION ALL
  SELECT DISTINCT 'platform', platform_id, platform_acronym, platform_date_id, date_type, date
  FROM partner JOIN system_platforms USING (system_id) JOIN platforms USING (platform_id) JOIN platform_dates USING (platform_id)
  WHERE coalesce(platform_life_cycle_phase, '') NOT IN ('Failed', 'Retired')
    AND coalesce(platform_acronym, '') NOT IN ('ALOS-1', 'FY1', 'MTSAT', 'Landsat-7', 'GRACE-1/2', 'Jason-2', 'DMSP', 'Landsat-5')
    AND platform_name <> 'nasa-topex, poseidon series-spacecraft'
), typed AS (
  SELECT level, entity_id, acronym, id, coalesce(date_type, 'Date Launched') AS date_type, date AS date_text,
         try_strptime(nullif(regexp_extract(date, '^(\d{1,2})-(\d{1,2})-(\d{4})', 0), ''), '%m-%d-%Y')::DATE AS date
  FROM dated WHERE date_type IS DISTINCT FROM 'OSC Comment'
), first AS (
  SELECT *, first_value(date_text) OVER (PARTITION BY level, entity_id, date_type ORDER BY id) AS used FROM typed
), conflicts AS (
  SELECT level, entity_id, date_type FROM typed GROUP BY ALL HAVING count(DISTINCT date) > 1
)
SELECT level, entity_id, any_value(acronym) AS acronym, date_type, date_text, any_value(date) AS date, count(*) AS rows,
       coalesce(date_text = any_value(used), false) AS in_use
FROM first JOIN conflicts USING (level, entity_id, date_type)
WHERE date IS NOT NULL
GROUP BY level, entity_id, date_type, date_text
