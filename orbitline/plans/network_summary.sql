-- Systems, satellite systems and platforms per network.
SELECT n.network_id, n.network_acronym,
  (SELECT count(DISTINCT ns.system_id) FROM network_systems ns WHERE ns.network_id = n.network_id) AS systems,
  (SELECT count(DISTINCT ns.system_id) FROM network_systems ns JOIN systems s ON s.system_id = ns.system_id
    WHERE ns.network_id = n.network_id AND s.system_type LIKE '%Satellite%') AS satellite_systems,
  (SELECT count(DISTINCT sp.platform_id) FROM network_systems ns JOIN system_platforms sp ON sp.system_id = ns.system_id
    WHERE ns.network_id = n.network_id) AS platforms
FROM networks n
