WITH life AS (SELECT * FROM {sensor_platform_lifetimes}),
years AS (SELECT unnest(range(2022, 2033))::INT AS year),
listed AS (SELECT sensor FROM (VALUES
  ('Microwave Sounder'), ('Hyperspectral Infrared Sounder'), ('Radio Occultation'), ('Multi-purpose Meteorological Imager GEO'),
  ('Multi-purpose Meteorological Imager LEO'), ('Multi-viewing, Multi-channel, Multi-polarisation imager'), ('Lightning Mapper'),
  ('Broadband Short/Long Wave Radiometer'), ('Visible/UV Radiometer'), ('UV Limb Spectrometer'), ('SWIR Imaging Spectrometer'),
  ('Precipitation Radar'), ('Microwave Imager'), ('Narrow Band Visible & Near Infrared Imager'), ('Radar Altimetry'),
  ('Scatterometer'), ('Sub-Millimeter Ice Cloud Imager'), ('Synthetic Aperture Radar'), ('High Resolution Optical Imager'),
  ('Coronograph'), ('EUV Imager'), ('X-ray Spectrograph'), ('Energetic Particle Sensor LEO & L1'),
  ('Energetic Particle Sensor GEO - Low energy electrons and protons'),
  ('Energetic Particle Sensor GEO - High energy electrons and protons'),
  ('Energetic Particle Sensor GEO - Very high energy protons'), ('Energetic Particle Sensor GEO - Energetic heavy ions'),
  ('Magnetometer'), ('Plasma Analyzer')) t(sensor)),
groups AS (
  SELECT sensor, NULL AS orbit_code FROM listed UNION SELECT sensor, NULL FROM life UNION SELECT sensor, orbit_code FROM life
), missing AS (
  SELECT g.sensor, g.orbit_code, y.year,
         y.year - row_number() OVER (PARTITION BY g.sensor, g.orbit_code ORDER BY y.year) AS island
  FROM groups g CROSS JOIN years y
  WHERE NOT EXISTS (
    SELECT 1 FROM life l
    WHERE l.sensor = g.sensor AND (g.orbit_code IS NULL OR l.orbit_code = g.orbit_code)
      AND year(l.launch_date) <= y.year AND l.launch_date <= l.eol_date
      -- The launch anniversary of that year is on or before the end of life.
      AND (year(l.eol_date) > y.year OR (year(l.eol_date) = y.year AND strftime(l.launch_date, '%m%d') <= strftime(l.eol_date, '%m%d'))))
), runs AS (
  SELECT sensor, orbit_code, min(year) AS first_year, max(year) AS last_year, count(*)::INT AS years
  FROM missing GROUP BY sensor, orbit_code, island
)
SELECT *, years = max(years) OVER (PARTITION BY sensor, orbit_code) AS longest FROM runs
