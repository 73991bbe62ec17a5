-- Per platform, an X for each listed sensor class named in the first five coverage slots.
WITH s AS (
  SELECT platform_id,
         CASE WHEN strpos(platform_deployment_plans, 'CGMS Information - ') > 0
              THEN regexp_extract(platform_deployment_plans, '(?s)^.*CGMS Information - (.*)$', 1)
              ELSE platform_deployment_plans END AS section
  FROM platforms WHERE platform_deployment_plans IS NOT NULL
), slots AS (SELECT platform_id, unnest(string_split(section, '|')[1:5]) AS slot FROM s),
vals AS (
  SELECT platform_id, ltrim(split_part(slot, ':', 2), E' \t\r\n') AS value
  FROM slots WHERE split_part(slot, ':', 1) = 'Sensors'
), found AS (
  SELECT platform_id, list(sensor) AS classes
  FROM (SELECT platform_id, unnest(string_split(value, '; ')) AS sensor FROM vals) GROUP BY platform_id
)
SELECT p.platform_id,
       CASE WHEN list_contains(c.classes, 'Microwave Sounder') THEN 'X' END AS s01,
       CASE WHEN list_contains(c.classes, 'Hyperspectral Infrared Sounder') THEN 'X' END AS s02,
       CASE WHEN list_contains(c.classes, 'Radio Occultation') THEN 'X' END AS s03,
       CASE WHEN list_contains(c.classes, 'Multi-purpose Meteorological Imager GEO') THEN 'X' END AS s04,
       CASE WHEN list_contains(c.classes, 'Multi-purpose Meteorological Imager LEO') THEN 'X' END AS s05,
       CASE WHEN list_contains(c.classes, 'Multi-viewing, Multi-channel, Multi-polarisation imager') THEN 'X' END AS s06,
       CASE WHEN list_contains(c.classes, 'Lightning Mapper') THEN 'X' END AS s07,
       CASE WHEN list_contains(c.classes, 'Broadband Short/Long Wave Radiometer') THEN 'X' END AS s08,
       CASE WHEN list_contains(c.classes, 'Visible/UV Radiometer') THEN 'X' END AS s09,
       CASE WHEN list_contains(c.classes, 'UV Limb Spectrometer') THEN 'X' END AS s10,
       CASE WHEN list_contains(c.classes, 'SWIR Imaging Spectrometer') THEN 'X' END AS s11,
       CASE WHEN list_contains(c.classes, 'Precipitation Radar') THEN 'X' END AS s12,
       CASE WHEN list_contains(c.classes, 'Microwave Imager') THEN 'X' END AS s13,
       CASE WHEN list_contains(c.classes, 'Narrow Band Visible & Near Infrared Imager') THEN 'X' END AS s14,
       CASE WHEN list_contains(c.classes, 'Radar Altimetry') THEN 'X' END AS s15,
       CASE WHEN list_contains(c.classes, 'Scatterometer') THEN 'X' END AS s16,
       CASE WHEN list_contains(c.classes, 'Sub-Millimeter Ice Cloud Imager') THEN 'X' END AS s17,
       CASE WHEN list_contains(c.classes, 'Synthetic Aperture Radar') THEN 'X' END AS s18,
       CASE WHEN list_contains(c.classes, 'High Resolution Optical Imager') THEN 'X' END AS s19,
       CASE WHEN list_contains(c.classes, 'Coronograph') THEN 'X' END AS s20,
       CASE WHEN list_contains(c.classes, 'EUV Imager') THEN 'X' END AS s21,
       CASE WHEN list_contains(c.classes, 'X-ray Spectrograph') THEN 'X' END AS s22,
       CASE WHEN list_contains(c.classes, 'Energetic Particle Sensor LEO & L1') THEN 'X' END AS s23,
       CASE WHEN list_contains(c.classes, 'Energetic Particle Sensor GEO - Low energy electrons and protons') THEN 'X' END AS s24,
       CASE WHEN list_contains(c.classes, 'Energetic Particle Sensor GEO - High energy electrons and protons') THEN 'X' END AS s25,
       CASE WHEN list_contains(c.classes, 'Energetic Particle Sensor GEO - Very high energy protons') THEN 'X' END AS s26,
       CASE WHEN list_contains(c.classes, 'Energetic Particle Sensor GEO - Energetic heavy ions') THEN 'X' END AS s27,
       CASE WHEN list_contains(c.classes, 'Magnetometer') THEN 'X' END AS s28,
       CASE WHEN list_contains(c.classes, 'Plasma Analyzer') THEN 'X' END AS s29
FROM platforms p LEFT JOIN found c ON c.platform_id = p.platform_id
