-- Platform key dates without the hand-listed wrong (acronym, date) pairs.
WITH listed(platform_acronym, date) AS (VALUES
  ('Landsat-8', '12-31-2025'),
  ('RCM-1/2/3', '12-31-2024'),
  ('NASA SMAP', '12-31-2025'),
  ('EOS-AURA', '01-01-2022'),
  ('Aqua', '12-31-2022'),
  ('Jason-3', '12-31-2020'),
  ('Meteosat-10', '12-31-2024'),
  ('Meteosat-11', '12-31-2024'),
  ('METOP-B', '12-31-2024'),
  ('METOP-C', '12-31-2024'),
  ('ScatSat-1', '12-31-2024'),
  ('Sentinel-3A', '12-31-2023'),
  ('Sentinel-1B', '12-31-2024'),
  ('Sentinel-1A', '12-31-2021'))
SELECT d.platform_date_id, d.platform_id, d.date_type, d.date, d.date_comment
FROM platform_dates d LEFT JOIN platforms p ON p.platform_id = d.platform_id
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.platform_acronym = p.platform_acronym AND l.date = d.date)
