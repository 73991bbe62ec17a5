-- Bridge and child rows whose id has no parent row.
SELECT 'network_systems.network_id' AS ref_column, count(*) AS orphan_rows, count(DISTINCT c.network_id) AS orphan_ids FROM network_systems c WHERE NOT EXISTS (SELECT 1 FROM networks WHERE networks.network_id = c.network_id)
UNION ALL
SELECT 'network_systems.system_id' AS ref_column, count(*) AS orphan_rows, count(DISTINCT c.system_id) AS orphan_ids FROM network_systems c WHERE NOT EXISTS (SELECT 1 FROM systems WHERE systems.system_id = c.system_id)
UNION ALL
SELECT 'system_dates.system_id' AS ref_column, count(*) AS orphan_rows, count(DISTINCT c.system_id) AS orphan_ids FROM system_dates c WHERE NOT EXISTS (SELECT 1 FROM systems WHERE systems.system_id = c.system_id)
UNION ALL
SELECT 'system_orgs.system_id' AS ref_column, count(*) AS orphan_rows, count(DISTINCT c.system_id) AS orphan_ids FROM system_orgs c WHERE NOT EXISTS (SELECT 1 FROM systems WHERE systems.system_id = c.system_id)
UNION ALL
SELECT 'system_platforms.system_id' AS ref_column, count(*) AS orphan_rows, count(DISTINCT c.system_id) AS orphan_ids FROM system_platforms c WHERE NOT EXISTS (SELECT 1 FROM systems WHERE systems.system_id = c.system_id)
UNION ALL
SELECT 'system_platforms.platform_id' AS ref_column, count(*) AS orphan_rows, count(DISTINCT c.platform_id) AS orphan_ids FROM system_platforms c WHERE NOT EXISTS (SELECT 1 FROM platforms WHERE platforms.platform_id = c.platform_id)
UNION ALL
SELECT 'platform_dates.platform_id' AS ref_column, count(*) AS orphan_rows, count(DISTINCT c.platform_id) AS orphan_ids FROM platform_dates c WHERE NOT EXISTS (SELECT 1 FROM platforms WHERE platforms.platform_id = c.platform_id)
UNION ALL
SELECT 'platform_orgs.platform_id' AS ref_column, count(*) AS orphan_rows, count(DISTINCT c.platform_id) AS orphan_ids FROM platform_orgs c WHERE NOT EXISTS (SELECT 1 FROM platforms WHERE platforms.platform_id = c.platform_id)
UNION ALL
SELECT 'platform_elements.platform_id' AS ref_column, count(*) AS orphan_rows, count(DISTINCT c.platform_id) AS orphan_ids FROM platform_elements c WHERE NOT EXISTS (SELECT 1 FROM platforms WHERE platforms.platform_id = c.platform_id)
UNION ALL
SELECT 'platform_elements.sensing_element_id' AS ref_column, count(*) AS orphan_rows, count(DISTINCT c.sensing_element_id) AS orphan_ids FROM platform_elements c WHERE NOT EXISTS (SELECT 1 FROM elements WHERE elements.sensing_element_id = c.sensing_element_id)
UNION ALL
SELECT 'element_orgs.sensing_element_id' AS ref_column, count(*) AS orphan_rows, count(DISTINCT c.sensing_element_id) AS orphan_ids FROM element_orgs c WHERE NOT EXISTS (SELECT 1 FROM elements WHERE elements.sensing_element_id = c.sensing_element_id)
