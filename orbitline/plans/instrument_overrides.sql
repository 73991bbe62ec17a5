-- Platforms with descriptive fields of a listed instrument they carry (none of the
-- default list is catalogued, so every platform keeps its own values).
WITH listed AS (
  SELECT * FROM elements
  WHERE sensing_element_acronym IN ('TSIS-2', 'SENTINEL-4A', 'SENTINEL-4B', 'ISS-EMIT', 'MOLI Lidar', 'MOLI Imager', 'ISS-DESIS')
), carried AS (
  SELECT DISTINCT pe.platform_id, e.sensing_element_id, e.sensing_element_name AS name,
         e.sensing_element_acronym AS acronym, e.sensing_element_type AS type,
         e.sensing_element_description AS description, e.sensing_element_life_cycle_phase AS phase, e.country_names
  FROM platform_elements pe JOIN listed e ON e.sensing_element_id = pe.sensing_element_id
  JOIN platforms p ON p.platform_id = pe.platform_id
)
SELECT * FROM carried
UNION ALL
SELECT platform_id, NULL, platform_name, platform_acronym, platform_type, platform_description,
       platform_life_cycle_phase, country_names
FROM platforms p WHERE NOT EXISTS (SELECT 1 FROM carried c WHERE c.platform_id = p.platform_id)
