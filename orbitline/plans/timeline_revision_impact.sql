WITH scope AS (
  SELECT DISTINCT p.platform_id, p.platform_acronym AS platform, p.platform_deployment_plans AS plans
  FROM networks n
  JOIN network_systems ns USING (network_id) JOIN systems s USING (system_id)
  JOIN system_platforms sp USING (system_id) JOIN platforms p USING (platform_id)
  WHERE n.network_acronym = 'CGMS' AND s.system_type LIKE '%Satellite%' AND p.platform_acronym IS NOT NULL
    AND p.platform_deployment_plans LIKE '%CGMS%'
    AND EXISTS (SELECT 1 FROM platform_orgs o WHERE o.platform_id = p.platform_id AND o.poh_affiliation_type <> 'PLATFORM OPERATOR')
    AND (NOT EXISTS (SELECT 1 FROM platform_elements pe WHERE pe.platform_id = p.platform_id)
      OR EXISTS (SELECT 1 FROM platform_elements pe LEFT JOIN elements e USING (sensing_element_id)
                 WHERE pe.platform_id = p.platform_id AND coalesce(e.sensing_element_type, '') NOT IN ('Failed', 'Degraded')))
), slots AS (
  SELECT platform_id, platform,
         unnest(string_split(string_split(plans, 'CGMS Information - ')[-1], '|')[1:4]) AS slot
  FROM scope
), classes AS (
  SELECT DISTINCT platform_id, platform, sensor FROM (
    SELECT platform_id, platform, unnest(string_split(ltrim(split_part(slot, ':', 2), E' \t\r\n'), '; ')) AS sensor
    FROM slots WHERE split_part(slot, ':', 1) = 'Sensors')
  WHERE sensor <> ''
), dated AS (
  SELECT sensor, platform, platform_date_id AS id, left(date_type, 6) = 'Date L' AS launched,
         try_strptime(nullif(regexp_extract(date, '^(\d{1,2})-(\d{1,2})-(\d{4})', 0), ''), '%m-%d-%Y')::DATE AS day
  FROM classes JOIN platform_dates USING (platform_id)
  WHERE date_type IN ('Date Launched', 'Date End of Life (EOL)')
), ends AS (
  SELECT sensor, platform,
         (list(day ORDER BY id) FILTER (launched))[1] AS first_launch, (list(day ORDER BY id) FILTER (NOT launched))[1] AS first_eol,
         arg_max(day, id) FILTER (launched AND day IS NOT NULL) AS latest_launch,
         arg_max(day, id) FILTER (NOT launched AND day IS NOT NULL) AS latest_eol
  FROM dated GROUP BY ALL
), cells AS (
  SELECT e.*, y.year,
         coalesce(year(first_launch) <= y.year AND (year(first_eol) > y.year
           OR year(first_eol) = y.year AND strftime(first_launch, '%m%d') <= strftime(first_eol, '%m%d')) AND first_launch <= first_eol, false) AS before,
         coalesce(year(latest_launch) <= y.year AND (year(latest_eol) > y.year
           OR year(latest_eol) = y.year AND strftime(latest_launch, '%m%d') <= strftime(latest_eol, '%m%d')) AND latest_launch <= latest_eol, false) AS after
  FROM ends e CROSS JOIN (SELECT unnest(range(2022, 2033))::INT AS year) y
)
SELECT sensor, platform, year, CASE WHEN after THEN 'gained' ELSE 'lost' END AS change,
       first_launch, first_eol, latest_launch, latest_eol
FROM cells WHERE before <> after
