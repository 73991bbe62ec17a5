-- Platforms per country and coarse orbit class, from each platform's country list literal.
WITH inner_text AS (
  SELECT platform_id, platform_life_cycle_phase AS phase,
         CASE WHEN orbit_type IS NULL THEN NULL WHEN orbit_type = 'Sun-synchronous' THEN 'SS'
              WHEN orbit_type = 'Geostationary' THEN 'Geo' ELSE 'Drift' END AS orbit_class,
         CASE WHEN strpos(country_names, '{') > 0
              THEN split_part(substr(country_names, strpos(country_names, '{') + 1), '}', 1) END AS inner_text
  FROM platforms
), pieces AS (
  SELECT platform_id, phase, orbit_class, trim(replace(unnest(string_split(inner_text, ',')), '"', '')) AS country
  FROM inner_text WHERE inner_text IS NOT NULL
)
SELECT country, orbit_class, count(DISTINCT platform_id) AS platforms,
       count(DISTINCT platform_id) FILTER (WHERE phase IS NULL OR phase NOT IN ('Failed', 'Retired', 'Degraded')) AS live
FROM pieces WHERE country <> '' GROUP BY country, orbit_class
