WITH countries AS (
  SELECT platform_id, trim(replace(unnest(string_split(split_part(split_part(country_names, '{', 2), '}', 1), ',')), '"', '')) AS country
  FROM platforms WHERE country_names LIKE '%{%'
), flying AS (
  SELECT coalesce(nullif(c.country, ''), '(unknown)') AS country, y.year, p.platform_id,
         CASE WHEN orbit_type IS NULL THEN '(unknown)' WHEN orbit_type = 'Sun-synchronous' THEN 'SS'
              WHEN orbit_type = 'Geostationary' THEN 'Geo' ELSE 'Drift' END AS orbit_class
  FROM platforms p JOIN {platform_year_expansion} y USING (platform_id)
  LEFT JOIN countries c ON c.platform_id = p.platform_id AND c.country <> ''
)
SELECT country, orbit_class, year, count(DISTINCT platform_id) AS platforms
FROM flying GROUP BY CUBE (country, orbit_class, year)
