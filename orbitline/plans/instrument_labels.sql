-- Instrument labels 'Name (ACR) - type'.
SELECT sensing_element_id,
       coalesce(sensing_element_name, 'NA')
       || CASE WHEN sensing_element_acronym IS NULL THEN '' ELSE ' (' || sensing_element_acronym || ')' END
       || CASE WHEN sensing_element_type IS NULL THEN '' ELSE ' - ' || sensing_element_type END AS label
FROM elements
