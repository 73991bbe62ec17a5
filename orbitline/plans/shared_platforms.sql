-- Platforms linked to two or more observing systems.
SELECT platform_id, count(DISTINCT system_id) AS systems,
       list_sort(list_distinct(list(system_id))) AS system_ids, count(*) AS links
FROM system_platforms GROUP BY platform_id HAVING count(DISTINCT system_id) >= 2
