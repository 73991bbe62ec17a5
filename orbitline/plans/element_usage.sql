-- Per instrument id: catalogued or not, host platforms and suppliers.
WITH ids AS (
  SELECT sensing_element_id FROM elements UNION SELECT sensing_element_id FROM platform_elements
)
SELECT i.sensing_element_id,
       EXISTS (SELECT 1 FROM elements e WHERE e.sensing_element_id = i.sensing_element_id) AS in_catalog,
       (SELECT count(DISTINCT platform_id) FROM platform_elements pe WHERE pe.sensing_element_id = i.sensing_element_id) AS platforms,
       (SELECT count(DISTINCT poh_master_id) FROM element_orgs o
         WHERE o.sensing_element_id = i.sensing_element_id AND o.poh_affiliation_type = 'SENSING ELEMENT SUPPLIER') AS suppliers
FROM ids i
