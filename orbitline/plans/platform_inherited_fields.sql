-- Platform description, phase and country, falling back to the system's.
WITH pairs AS (SELECT DISTINCT system_id, platform_id FROM system_platforms)
SELECT pr.system_id, pr.platform_id,
       coalesce(p.platform_description, s.system_description) AS description,
       coalesce(p.platform_life_cycle_phase, s.system_life_cycle_phase) AS phase,
       CASE WHEN pc = '' THEN sc ELSE pc END AS country
FROM pairs pr
JOIN systems s ON s.system_id = pr.system_id
JOIN platforms p ON p.platform_id = pr.platform_id,
LATERAL (SELECT
  replace(CASE WHEN strpos(p.country_names, '{') > 0 THEN split_part(substr(p.country_names, strpos(p.country_names, '{') + 1), '}', 1) END, '"', '') AS pc,
  replace(CASE WHEN strpos(s.country_names, '{') > 0 THEN split_part(substr(s.country_names, strpos(s.country_names, '{') + 1), '}', 1) END, '"', '') AS sc)
