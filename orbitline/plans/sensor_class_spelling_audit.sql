-- Sensor class spellings outside the chart list, with the listed class they match loosely.
WITH s AS (
  SELECT platform_id,
         CASE WHEN strpos(platform_deployment_plans, 'CGMS Information - ') > 0
              THEN regexp_extract(platform_deployment_plans, '(?s)^.*CGMS Information - (.*)$', 1)
              ELSE platform_deployment_plans END AS section
  FROM platforms WHERE platform_deployment_plans IS NOT NULL
), slots AS (
  SELECT platform_id, unnest(string_split(section, '|')[1:4]) AS slot FROM s
), vals AS (
  SELECT platform_id, ltrim(split_part(slot, ':', 2), E' \t\r\n') AS value
  FROM slots WHERE split_part(slot, ':', 1) = 'Sensors'
), pieces AS (
  SELECT platform_id, unnest(string_split(value, '; ')) AS sensor FROM vals
),
classes AS (SELECT DISTINCT platform_id, sensor FROM pieces WHERE sensor <> ''),
listed(nearest) AS (VALUES
  ('Microwave Sounder'),
  ('Hyperspectral Infrared Sounder'),
  ('Radio Occultation'),
  ('Multi-purpose Meteorological Imager GEO'),
  ('Multi-purpose Meteorological Imager LEO'),
  ('Multi-viewing, Multi-channel, Multi-polarisation imager'),
  ('Lightning Mapper'),
  ('Broadband Short/Long Wave Radiometer'),
  ('Visible/UV Radiometer'),
  ('UV Limb Spectrometer'),
  ('SWIR Imaging Spectrometer'),
  ('Precipitation Radar'),
  ('Microwave Imager'),
  ('Narrow Band Visible & Near Infrared Imager'),
  ('Radar Altimetry'),
  ('Scatterometer'),
  ('Sub-Millimeter Ice Cloud Imager'),
  ('Synthetic Aperture Radar'),
  ('High Resolution Optical Imager'),
  ('Coronograph'),
  ('EUV Imager'),
  ('X-ray Spectrograph'),
  ('Energetic Particle Sensor LEO & L1'),
  ('Energetic Particle Sensor GEO - Low energy electrons and protons'),
  ('Energetic Particle Sensor GEO - High energy electrons and protons'),
  ('Energetic Particle Sensor GEO - Very high energy protons'),
  ('Energetic Particle Sensor GEO - Energetic heavy ions'),
  ('Magnetometer'),
  ('Plasma Analyzer'))
SELECT c.sensor, count(DISTINCT c.platform_id) AS platforms,
       (SELECT l.nearest FROM listed l WHERE regexp_replace(lower(l.nearest), ' +', ' ', 'g') = regexp_replace(lower(c.sensor), ' +', ' ', 'g')) AS nearest
FROM classes c WHERE c.sensor NOT IN (SELECT nearest FROM listed)
GROUP BY c.sensor
