-- Live instruments per platform joined '; ', gone or missing ones printed NA last.
WITH live AS (
  SELECT sensing_element_id,
         coalesce(sensing_element_name, 'NA')
         || CASE WHEN sensing_element_acronym IS NULL THEN '' ELSE ' (' || sensing_element_acronym || ')' END
         || CASE WHEN sensing_element_type IS NULL THEN '' ELSE ' - ' || sensing_element_type END AS label
  FROM elements
  WHERE sensing_element_life_cycle_phase IS NULL OR sensing_element_life_cycle_phase NOT IN ('Failed', 'Retired')
)
SELECT pe.platform_id,
       string_agg(coalesce(l.label, 'NA'), '; '
                  ORDER BY l.label IS NULL, pe.sensing_element_id, pe.platform_sensing_element_id) AS instruments
FROM platform_elements pe LEFT JOIN live l ON l.sensing_element_id = pe.sensing_element_id
GROUP BY pe.platform_id
