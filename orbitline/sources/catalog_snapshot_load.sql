-- Rows read, distinct whole rows and rows with a null id, per catalog table.
SELECT 'networks' AS table_name, (SELECT count(*) FROM networks) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM networks)) AS distinct_rows, (SELECT count(*) FROM networks WHERE network_id IS NULL) AS null_id_rows
UNION ALL
SELECT 'network_systems' AS table_name, (SELECT count(*) FROM network_systems) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM network_systems)) AS distinct_rows, (SELECT count(*) FROM network_systems WHERE network_id IS NULL OR system_id IS NULL) AS null_id_rows
UNION ALL
SELECT 'systems' AS table_name, (SELECT count(*) FROM systems) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM systems)) AS distinct_rows, (SELECT count(*) FROM systems WHERE system_id IS NULL) AS null_id_rows
UNION ALL
SELECT 'system_dates' AS table_name, (SELECT count(*) FROM system_dates) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM system_dates)) AS distinct_rows, (SELECT count(*) FROM system_dates WHERE system_date_id IS NULL OR system_id IS NULL) AS null_id_rows
UNION ALL
SELECT 'system_orgs' AS table_name, (SELECT count(*) FROM system_orgs) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM system_orgs)) AS distinct_rows, (SELECT count(*) FROM system_orgs WHERE system_poh_id IS NULL OR system_id IS NULL OR poh_master_id IS NULL) AS null_id_rows
UNION ALL
SELECT 'system_platforms' AS table_name, (SELECT count(*) FROM system_platforms) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM system_platforms)) AS distinct_rows, (SELECT count(*) FROM system_platforms WHERE system_platform_id IS NULL OR system_id IS NULL OR platform_id IS NULL) AS null_id_rows
UNION ALL
SELECT 'platforms' AS table_name, (SELECT count(*) FROM platforms) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM platforms)) AS distinct_rows, (SELECT count(*) FROM platforms WHERE platform_id IS NULL) AS null_id_rows
UNION ALL
SELECT 'platform_dates' AS table_name, (SELECT count(*) FROM platform_dates) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM platform_dates)) AS distinct_rows, (SELECT count(*) FROM platform_dates WHERE platform_date_id IS NULL OR platform_id IS NULL) AS null_id_rows
UNION ALL
SELECT 'platform_orgs' AS table_name, (SELECT count(*) FROM platform_orgs) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM platform_orgs)) AS distinct_rows, (SELECT count(*) FROM platform_orgs WHERE platform_poh_id IS NULL OR platform_id IS NULL OR poh_master_id IS NULL) AS null_id_rows
UNION ALL
SELECT 'elements' AS table_name, (SELECT count(*) FROM elements) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM elements)) AS distinct_rows, (SELECT count(*) FROM elements WHERE sensing_element_id IS NULL) AS null_id_rows
UNION ALL
SELECT 'platform_elements' AS table_name, (SELECT count(*) FROM platform_elements) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM platform_elements)) AS distinct_rows, (SELECT count(*) FROM platform_elements WHERE platform_sensing_element_id IS NULL OR platform_id IS NULL OR sensing_element_id IS NULL) AS null_id_rows
UNION ALL
SELECT 'element_orgs' AS table_name, (SELECT count(*) FROM element_orgs) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM element_orgs)) AS distinct_rows, (SELECT count(*) FROM element_orgs WHERE sensing_element_poh_id IS NULL OR sensing_element_id IS NULL OR poh_master_id IS NULL) AS null_id_rows
