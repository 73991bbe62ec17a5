WITH years AS (SELECT unnest(range(2022, 2033))::INT AS year),
cells AS (
  SELECT l.sensor, y.year, l.platform, l.longitude - 360 * floor((l.longitude + 180) / 360) AS position
  FROM {sensor_platform_lifetimes} l JOIN years y
    ON year(l.launch_date) <= y.year AND l.launch_date <= l.eol_date
   AND l.launch_date + to_years(y.year - year(l.launch_date)::INT)
       + CASE WHEN strftime(l.launch_date, '%m-%d') = '02-29' AND NOT (y.year % 4 = 0 AND (y.year % 100 <> 0 OR y.year % 400 = 0))
              THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END <= l.eol_date
  WHERE isfinite(l.longitude)
), pairs AS (
  -- The eastward way from every position to every other one; the nearest is its neighbour.
  SELECT a.sensor, a.year, a.position AS gap_from,
         min(CASE WHEN b.position > a.position THEN b.position - a.position ELSE b.position - a.position + 360 END) AS gap,
         arg_min(b.position, CASE WHEN b.position > a.position THEN b.position - a.position ELSE b.position - a.position + 360 END) AS gap_to
  FROM (SELECT DISTINCT sensor, year, position FROM cells) a
  JOIN (SELECT DISTINCT sensor, year, position FROM cells) b USING (sensor, year)
  GROUP BY ALL
), widest AS (
  SELECT sensor, year, max(gap) AS widest_gap_deg FROM pairs GROUP BY ALL
), chosen AS (
  SELECT sensor, year, widest_gap_deg, min(gap_from) AS gap_from, arg_min(gap_to, gap_from) AS gap_to
  FROM pairs JOIN widest USING (sensor, year) WHERE gap >= widest_gap_deg - 0.000001 GROUP BY ALL
)
SELECT sensor, year, count(DISTINCT platform) AS platforms, count(DISTINCT position) AS positions,
       widest_gap_deg, gap_from, gap_to
FROM cells JOIN chosen USING (sensor, year)
GROUP BY ALL
