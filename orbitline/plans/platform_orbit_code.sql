-- Chart-cell orbit code per platform.
WITH p AS (
  SELECT platform_id, orbit_type,
         try_cast(satellite_longitude_deg AS DOUBLE) AS lon,
         try_cast(orbit_inclination_deg AS DOUBLE) AS incl,
         CAST(nullif(regexp_extract(orbit_crossing_time, '^([01]?[0-9]|2[0-3]):[0-5][0-9]', 1), '') AS INTEGER) AS hour
  FROM platforms
), c AS (
  SELECT *,
    CASE WHEN lon IS NULL THEN NULL WHEN lon = 0 THEN '0'
         ELSE regexp_replace(CAST(lon AS VARCHAR), '\.0$', '') END AS lon_text
  FROM p
)
SELECT platform_id,
  CASE WHEN orbit_type IS NULL THEN 'TBD'
       WHEN orbit_type = 'Geostationary' THEN coalesce(lon_text, 'TBD')
       WHEN orbit_type = 'Sun-synchronous' THEN
         CASE WHEN hour IS NULL THEN 'SS NA' WHEN hour < 9 THEN 'SS Early AM'
              WHEN hour < 12 THEN 'SS Mid AM' ELSE 'SS PM' END
       WHEN orbit_type = 'Drifting' THEN
         CASE WHEN incl IS NULL THEN 'TBD' WHEN incl < 30 THEN 'SS Drift Low Incl' ELSE 'SS Drifting' END
       ELSE orbit_type END AS orbit_code,
  CASE WHEN orbit_type IS NULL THEN 'TBD'
       WHEN orbit_type = 'Geostationary' THEN coalesce(lon_text, 'TBD')
       WHEN orbit_type = 'Sun-synchronous' THEN 'Sun-synchronous'
       WHEN orbit_type = 'Drifting' THEN
         CASE WHEN incl IS NULL THEN 'TBD' WHEN incl < 30 THEN 'SS Drift Low Incl' ELSE 'SS Drifting' END
       ELSE orbit_type END AS sun_sync_code,
  CASE WHEN orbit_type = 'Geostationary' THEN lon END AS longitude
FROM c
