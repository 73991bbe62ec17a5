-- Owner label per platform organisation row.
SELECT platform_poh_id, platform_id, poh_affiliation_type,
       nullif(CASE WHEN level_2_short_name IS NULL THEN 'NA (NA)'
                   WHEN level_2_short_name = 'NASA'
                     THEN coalesce(level_2_name, 'NA') || ' (' || level_2_short_name || ')'
                   ELSE coalesce(level_3_name, 'NA') || ' (' || coalesce(level_3_short_name, 'NA') || ')'
              END, 'NONE (NA)') AS owner_name
FROM platform_orgs
