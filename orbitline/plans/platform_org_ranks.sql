-- Organisation rows per platform and its first three agencies by arrival.
WITH r AS (
  SELECT platform_id, level_3_short_name,
         row_number() OVER (PARTITION BY platform_id ORDER BY platform_poh_id) AS rn
  FROM platform_orgs
)
SELECT platform_id, count(*) AS orgs,
       max(CASE WHEN rn = 1 THEN level_3_short_name END) AS agency_1,
       max(CASE WHEN rn = 2 THEN level_3_short_name END) AS agency_2,
       max(CASE WHEN rn = 3 THEN level_3_short_name END) AS agency_3
FROM r GROUP BY platform_id
