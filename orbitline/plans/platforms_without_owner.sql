-- Platforms with no affiliation other than operator.
SELECT p.platform_id, p.platform_name, p.platform_acronym,
       (SELECT count(*) FROM platform_orgs o WHERE o.platform_id = p.platform_id) AS org_rows
FROM platforms p
WHERE NOT EXISTS (
  SELECT 1 FROM platform_orgs o
  WHERE o.platform_id = p.platform_id AND o.poh_affiliation_type IS NOT NULL
    AND o.poh_affiliation_type <> 'PLATFORM OPERATOR')
