-- Affiliation spellings per organisation table that match no canonical type
-- exactly, with rows, entities touched and the canonical type once trimmed and
-- upper-cased.
WITH canon(t) AS (VALUES ('OBSERVING SYSTEM OWNER'), ('OBSERVING SYSTEM OPERATOR'), ('PLATFORM OWNER'),
                         ('PLATFORM OPERATOR'), ('SENSING ELEMENT SUPPLIER'), ('SENSING ELEMENT OWNER')),
orgs AS (
  SELECT 'system_orgs' AS table_name, poh_affiliation_type AS affiliation, system_id AS entity FROM system_orgs
  UNION ALL SELECT 'platform_orgs', poh_affiliation_type, platform_id FROM platform_orgs
  UNION ALL SELECT 'element_orgs', poh_affiliation_type, sensing_element_id FROM element_orgs
)
SELECT o.table_name, o.affiliation,
       max(CASE WHEN upper(trim(o.affiliation)) IN (SELECT t FROM canon) THEN upper(trim(o.affiliation)) END) AS canonical,
       count(*) AS rows, count(DISTINCT o.entity) AS entities
FROM orgs o
WHERE o.affiliation IS NULL OR o.affiliation NOT IN (SELECT t FROM canon)
GROUP BY o.table_name, o.affiliation
