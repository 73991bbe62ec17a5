-- Systems linked through shared platforms, grouped into connected clusters.
WITH RECURSIVE links AS (
  SELECT DISTINCT a.system_id AS src, b.system_id AS dst
  FROM system_platforms a JOIN system_platforms b ON a.platform_id = b.platform_id
), reach(system_id, other) AS (
  SELECT DISTINCT system_id, system_id FROM system_platforms
  UNION
  SELECT r.system_id, l.dst FROM reach r JOIN links l ON l.src = r.other
), clusters AS (
  SELECT system_id, min(other) AS cluster_id FROM reach GROUP BY system_id
)
SELECT system_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM clusters
