-- Networks, memberships and systems full-joined.
SELECT coalesce(ns.network_id, n.network_id) AS network_id, n.network_acronym,
       coalesce(ns.system_id, s.system_id) AS system_id, s.system_name
FROM network_systems ns
FULL JOIN networks n ON ns.network_id = n.network_id
FULL JOIN systems s ON ns.system_id = s.system_id
