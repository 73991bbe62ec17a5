WITH life AS (SELECT * FROM {sensor_platform_lifetimes}),
owners AS (
  -- Platforms merged under one acronym for a class, with each one's owners.
  SELECT DISTINCT c.sensor, p.platform_acronym AS platform, o.owner_name
  FROM {platform_sensor_classes} c JOIN platforms p USING (platform_id)
  JOIN platform_orgs r USING (platform_id) JOIN {platform_owner_labels} o USING (platform_poh_id)
  WHERE r.poh_affiliation_type <> 'PLATFORM OPERATOR' AND o.owner_name IS NOT NULL
), cells AS (
  SELECT l.sensor, l.platform, l.orbit_code, y.year
  FROM life l JOIN (SELECT unnest(range(2022, 2033))::INT AS year) y
    ON year(launch_date) <= y.year AND launch_date <= eol_date
   AND (year(eol_date) > y.year OR year(eol_date) = y.year AND strftime(launch_date, '%m%d') <= strftime(eol_date, '%m%d'))
), taken AS (
  SELECT w.owner_name, c.*, o.owner_name IS NOT NULL AS gone
  FROM (SELECT DISTINCT sensor, year, owner_name FROM cells JOIN owners USING (sensor, platform)) w
  JOIN cells c USING (sensor, year)
  LEFT JOIN owners o ON o.sensor = c.sensor AND o.platform = c.platform AND o.owner_name = w.owner_name
)
SELECT sensor, year, owner_name, count(*) AS platforms, count(*) FILTER (gone) AS lost, count(DISTINCT orbit_code) AS orbits,
       count(DISTINCT orbit_code) - count(DISTINCT orbit_code) FILTER (NOT gone) AS orbits_lost, bool_and(gone) AS uncovered
FROM taken GROUP BY ALL
