-- Long and short organisation paths of instrument organisation rows.
WITH o AS (
  SELECT sensing_element_poh_id, sensing_element_id,
         nullif(level_3_name, 'NONE') AS n3, level_3_short_name AS s3,
         nullif(level_4_name, 'NONE') AS n4, level_4_short_name AS s4
  FROM element_orgs
)
SELECT sensing_element_poh_id, sensing_element_id,
       CASE WHEN n4 IS NULL THEN l3
            ELSE coalesce(l3, 'NA') || ', ' || CASE WHEN s4 IS NULL THEN n4 ELSE n4 || ' (' || s4 || ')' END END AS long_path,
       CASE WHEN s4 IS NULL THEN s3 ELSE s3 || ' - ' || s4 END AS short_path
FROM (SELECT *, CASE WHEN s3 IS NULL THEN n3 ELSE coalesce(n3, 'NA') || ' (' || s3 || ')' END AS l3 FROM o)
