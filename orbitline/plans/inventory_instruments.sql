WITH slots AS (
  SELECT sensing_element_id, unnest(string_split(sensing_element_deployment_plans, '|')[1:3]) AS slot,
         unnest(range(1, len(string_split(sensing_element_deployment_plans, '|')[1:3]) + 1)) AS n
  FROM element_partner_plans
), firsts AS (
  SELECT sensing_element_id,
         max(value) FILTER (key = 'Agreement Status') AS agreement_status, max(value) FILTER (key = 'NESDIS Status') AS nesdis_status,
         max(value) FILTER (key = 'Data Available to NESDIS') AS data_available,
         max(value) FILTER (key = 'IA Evaluation of data availability') AS ia_evaluation
  FROM (SELECT sensing_element_id, string_split(slot, ': ')[1] AS key, arg_min(coalesce(string_split(slot, ': ')[2], chr(0)), n) AS value
        FROM slots GROUP BY ALL)
  GROUP BY ALL
)
SELECT e.sensing_element_id, sensing_element_name, sensing_element_acronym, sensing_element_type, sensing_element_description,
       sensing_element_life_cycle_phase,
       CASE WHEN country_names LIKE '%{%' THEN replace(split_part(substr(country_names, strpos(country_names, '{') + 1), '}', 1), '"', '') END AS country,
       nullif(agreement_status, chr(0)) AS agreement_status, nullif(nesdis_status, chr(0)) AS nesdis_status,
       nullif(data_available, chr(0)) AS data_available, nullif(ia_evaluation, chr(0)) AS ia_evaluation,
       o.long_path AS organizations, pe.platform_id
FROM element_partner_plans JOIN elements e USING (sensing_element_id)
LEFT JOIN firsts f ON f.sensing_element_id = e.sensing_element_id
LEFT JOIN (SELECT p.* FROM {element_org_paths} p JOIN element_orgs USING (sensing_element_poh_id)
           WHERE poh_affiliation_type = 'SENSING ELEMENT SUPPLIER') o ON o.sensing_element_id = e.sensing_element_id
LEFT JOIN platform_elements pe ON pe.sensing_element_id = e.sensing_element_id
