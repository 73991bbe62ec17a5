-- Partner status attributes per platform (first slot wins per key).
WITH s AS (
  SELECT platform_id,
         CASE WHEN strpos(platform_deployment_plans, 'CGMS') > 0
              THEN substr(platform_deployment_plans, 1, strpos(platform_deployment_plans, 'CGMS') - 1)
              ELSE platform_deployment_plans END AS pre
  FROM platforms
), t AS (
  SELECT platform_id,
         CASE WHEN strpos(pre, 'IIAD Information -') > 0
              THEN regexp_extract(pre, '(?s)^.*IIAD Information -(.*)$', 1) ELSE pre END AS section
  FROM s
), slots AS (
  SELECT platform_id, unnest(string_split(section, '|')[1:4]) AS slot,
         generate_subscripts(string_split(section, '|')[1:4], 1) AS n
  FROM t
), kv AS (
  SELECT platform_id, n, trim(split_part(slot, ': ', 1)) AS key,
         CASE WHEN strpos(slot, ': ') = 0 THEN NULL ELSE split_part(slot, ': ', 2) END AS value
  FROM slots
), firsts AS (
  SELECT platform_id, key, value,
         row_number() OVER (PARTITION BY platform_id, key ORDER BY n) AS rn
  FROM kv
)
SELECT p.platform_id,
  max(CASE WHEN f.key = 'Agreement Status' THEN f.value END) AS agreement_status,
  max(CASE WHEN f.key = 'NESDIS Status' THEN f.value END) AS nesdis_status,
  max(CASE WHEN f.key = 'Data Available to NESDIS' THEN f.value END) AS data_available,
  max(CASE WHEN f.key = 'IA Evaluation of data availability' THEN f.value END) AS ia_evaluation
FROM platforms p LEFT JOIN firsts f ON f.platform_id = p.platform_id AND f.rn = 1
GROUP BY p.platform_id
