-- Platform names without the first ' - Spacecraft'.
SELECT platform_id,
       CASE WHEN strpos(platform_name, ' - Spacecraft') > 0
            THEN substr(platform_name, 1, strpos(platform_name, ' - Spacecraft') - 1)
                 || substr(platform_name, strpos(platform_name, ' - Spacecraft') + 13)
            ELSE platform_name END AS satellite
FROM platforms
