-- Sensor classes named in the Sensors slot of each platform's coverage section.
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
)
SELECT DISTINCT platform_id, sensor FROM pieces WHERE sensor <> ''
