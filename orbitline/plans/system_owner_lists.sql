-- Owner organisations per system in arrival order.
SELECT system_id,
       string_agg(CASE WHEN level_3_short_name IS NULL THEN coalesce(nullif(level_3_name, 'NONE'), 'NA')
                       ELSE coalesce(nullif(level_3_name, 'NONE'), 'NA') || ' (' || level_3_short_name || ')' END,
                  ', ' ORDER BY system_poh_id) AS organizations,
       count(*) AS owners
FROM system_orgs WHERE poh_affiliation_type = 'OBSERVING SYSTEM OWNER'
GROUP BY system_id
