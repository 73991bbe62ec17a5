-- Coverage-section plan text as ordered key/value slots (first five).
WITH s AS (
  SELECT platform_id,
         CASE WHEN strpos(platform_deployment_plans, 'CGMS Information - ') > 0
              THEN regexp_extract(platform_deployment_plans, '(?s)^.*CGMS Information - (.*)$', 1)
              ELSE platform_deployment_plans END AS section
  FROM platforms WHERE platform_deployment_plans IS NOT NULL
), slots AS (
  SELECT platform_id, unnest(string_split(section, '|')[1:5]) AS slot,
         generate_subscripts(string_split(section, '|')[1:5], 1) AS slot_no
  FROM s
)
SELECT platform_id, CAST(slot_no AS INTEGER) AS slot,
       trim(split_part(slot, ':', 1)) AS key,
       CASE WHEN strpos(slot, ':') = 0 THEN NULL
            ELSE nullif(ltrim(split_part(slot, ':', 2), E' \t\r\n'), '') END AS value
FROM slots
