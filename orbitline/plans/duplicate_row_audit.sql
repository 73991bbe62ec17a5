-- Whole rows occurring more than once, per catalog table.
SELECT 'networks' AS table_name, network_id AS first_id, n AS copies FROM (SELECT networks.*, count(*) AS n FROM networks GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'network_systems' AS table_name, network_id AS first_id, n AS copies FROM (SELECT network_systems.*, count(*) AS n FROM network_systems GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'systems' AS table_name, system_id AS first_id, n AS copies FROM (SELECT systems.*, count(*) AS n FROM systems GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'system_dates' AS table_name, system_date_id AS first_id, n AS copies FROM (SELECT system_dates.*, count(*) AS n FROM system_dates GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'system_orgs' AS table_name, system_poh_id AS first_id, n AS copies FROM (SELECT system_orgs.*, count(*) AS n FROM system_orgs GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'system_platforms' AS table_name, system_platform_id AS first_id, n AS copies FROM (SELECT system_platforms.*, count(*) AS n FROM system_platforms GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'platforms' AS table_name, platform_id AS first_id, n AS copies FROM (SELECT platforms.*, count(*) AS n FROM platforms GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'platform_dates' AS table_name, platform_date_id AS first_id, n AS copies FROM (SELECT platform_dates.*, count(*) AS n FROM platform_dates GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'platform_orgs' AS table_name, platform_poh_id AS first_id, n AS copies FROM (SELECT platform_orgs.*, count(*) AS n FROM platform_orgs GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'elements' AS table_name, sensing_element_id AS first_id, n AS copies FROM (SELECT elements.*, count(*) AS n FROM elements GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'platform_elements' AS table_name, platform_sensing_element_id AS first_id, n AS copies FROM (SELECT platform_elements.*, count(*) AS n FROM platform_elements GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'element_orgs' AS table_name, sensing_element_poh_id AS first_id, n AS copies FROM (SELECT element_orgs.*, count(*) AS n FROM element_orgs GROUP BY ALL HAVING count(*) > 1)
