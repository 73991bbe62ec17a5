-- Platforms per owner label, and those flying on 2026-01-01.
WITH firsts AS (
  SELECT platform_id, date_type,
         CAST(try_strptime(nullif(regexp_extract(date, '^(\d{1,2})-(\d{1,2})-(\d{4})', 0), ''), '%m-%d-%Y') AS DATE) AS d,
         row_number() OVER (PARTITION BY platform_id, date_type ORDER BY platform_date_id) AS rn
  FROM platform_dates WHERE date_type IN ('Date Launched', 'Date End of Life (EOL)')
), life AS (
  SELECT platform_id,
         max(CASE WHEN date_type = 'Date Launched' THEN d END) AS launch_date,
         max(CASE WHEN date_type = 'Date End of Life (EOL)' THEN d END) AS eol_date
  FROM firsts WHERE rn = 1 GROUP BY platform_id
)
,
owners AS (
  SELECT DISTINCT platform_id,
         nullif(CASE WHEN level_2_short_name IS NULL THEN 'NA (NA)'
                     WHEN level_2_short_name = 'NASA' THEN coalesce(level_2_name, 'NA') || ' (' || level_2_short_name || ')'
                     ELSE coalesce(level_3_name, 'NA') || ' (' || coalesce(level_3_short_name, 'NA') || ')' END, 'NONE (NA)') AS owner_name
  FROM platform_orgs WHERE poh_affiliation_type IS NOT NULL AND poh_affiliation_type <> 'PLATFORM OPERATOR'
)
SELECT o.owner_name, count(DISTINCT o.platform_id) AS platforms,
       count(DISTINCT o.platform_id) FILTER (WHERE l.launch_date <= DATE '2026-01-01' AND DATE '2026-01-01' <= l.eol_date) AS flying
FROM owners o LEFT JOIN life l ON l.platform_id = o.platform_id
WHERE o.owner_name IS NOT NULL GROUP BY o.owner_name
