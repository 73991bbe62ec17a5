-- Distinct owner labels per platform in first-seen order.
WITH l AS (
  SELECT platform_id, platform_poh_id,
         nullif(CASE WHEN level_2_short_name IS NULL THEN 'NA (NA)'
                     WHEN level_2_short_name = 'NASA' THEN coalesce(level_2_name, 'NA') || ' (' || level_2_short_name || ')'
                     ELSE coalesce(level_3_name, 'NA') || ' (' || coalesce(level_3_short_name, 'NA') || ')' END, 'NONE (NA)') AS label
  FROM platform_orgs WHERE poh_affiliation_type IS NOT NULL AND poh_affiliation_type <> 'PLATFORM OPERATOR'
), firsts AS (
  SELECT platform_id, coalesce(label, 'NA') AS shown, label, min(platform_poh_id) AS first_seen
  FROM l GROUP BY platform_id, coalesce(label, 'NA'), label
), known AS (
  SELECT platform_id, label, min(platform_poh_id) AS first_seen FROM l WHERE label IS NOT NULL GROUP BY platform_id, label
)
SELECT p.platform_id,
       (SELECT string_agg(shown, ', ' ORDER BY first_seen) FROM
          (SELECT shown, min(first_seen) AS first_seen FROM firsts f WHERE f.platform_id = p.platform_id GROUP BY shown)) AS agencies,
       coalesce((SELECT string_agg(label, ', ' ORDER BY first_seen) FROM known k WHERE k.platform_id = p.platform_id), '') AS agencies_known
FROM (SELECT DISTINCT platform_id FROM l) p
