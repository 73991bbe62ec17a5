-- Distinct orbit type spellings with platform counts.
SELECT orbit_type, count(*) AS platforms,
       coalesce(orbit_type IN ('Sun-synchronous', 'Geostationary', 'Drifting', 'L1'), false) AS classified
FROM platforms GROUP BY orbit_type
