WITH scope AS (
  SELECT DISTINCT p.platform_id, p.platform_acronym AS acronym, k.orbit_code, n.satellite AS name,
         trim(replace(lower(n.satellite), '-', ' ')) AS name_key
  FROM networks w
  JOIN network_systems ns USING (network_id) JOIN systems s USING (system_id)
  JOIN system_platforms sp USING (system_id) JOIN platforms p USING (platform_id)
  JOIN {platform_clean_names} n ON n.platform_id = p.platform_id
  JOIN {platform_orbit_code} k ON k.platform_id = p.platform_id
  WHERE w.network_acronym = 'CGMS' AND s.system_type LIKE '%Satellite%' AND p.platform_deployment_plans LIKE '%CGMS%'
    AND coalesce(p.platform_life_cycle_phase, '') NOT IN ('Failed', 'Retired', 'Degraded')
    AND EXISTS (SELECT 1 FROM platform_orgs o WHERE o.platform_id = p.platform_id AND o.poh_affiliation_type <> 'PLATFORM OPERATOR')
    AND (NOT EXISTS (SELECT 1 FROM platform_elements pe WHERE pe.platform_id = p.platform_id)
      OR EXISTS (SELECT 1 FROM platform_elements pe LEFT JOIN elements e USING (sensing_element_id)
                 WHERE pe.platform_id = p.platform_id AND coalesce(e.sensing_element_type, '') NOT IN ('Failed', 'Degraded')))
), merged AS (
  SELECT DISTINCT name_key FROM scope WHERE name_key IS NOT NULL GROUP BY name_key, name HAVING count(DISTINCT acronym) > 1
)
SELECT name_key, count(DISTINCT platform_id) AS platforms, count(DISTINCT name) AS matrix_rows,
       count(DISTINCT acronym) AS acronyms, count(DISTINCT orbit_code) AS orbit_codes,
       count(DISTINCT name) > 1 AS split, name_key IN (SELECT name_key FROM merged) AS merged
FROM scope WHERE name_key IS NOT NULL
GROUP BY name_key HAVING count(DISTINCT platform_id) > 1
