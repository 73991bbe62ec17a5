-- Orbit description per platform.
WITH p AS (
  SELECT *, try_cast(satellite_longitude_deg AS DOUBLE) AS lon FROM platforms
), q AS (
  SELECT *,
    CASE WHEN lon < 0 THEN regexp_replace(CAST(abs(lon) AS VARCHAR), '\.0$', '') || ' W'
         WHEN lon > 0 THEN regexp_replace(CAST(lon AS VARCHAR), '\.0$', '') || ' E'
         WHEN lon = 0 THEN '0' END AS pos
  FROM p
)
SELECT platform_id,
  CASE WHEN orbit_type = 'Sun-synchronous' THEN
         CASE WHEN orbit_crossing_time IS NULL AND sun_side_equatorial_crossing_mode IS NULL
              THEN 'Sun-synchronous'
              ELSE 'Sun-synchronous (' || coalesce(orbit_crossing_time, 'NA') || ' '
                   || coalesce(sun_side_equatorial_crossing_mode, 'NA') || ')' END
       WHEN orbit_type = 'Geostationary' THEN
         CASE WHEN pos IS NULL THEN 'Geostationary' ELSE 'Geostationary (' || pos || ')' END
       WHEN orbit_type = 'Drifting' THEN 'Drifting (' || coalesce(orbit_inclination_deg, 'NA') || ')'
       ELSE orbit_type END AS orbit_description
FROM q
