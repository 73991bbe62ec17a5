-- One row per platform and non-empty country of its list literal.
WITH t AS (
  SELECT platform_id,
         CASE WHEN strpos(country_names, '{') > 0
              THEN split_part(substr(country_names, strpos(country_names, '{') + 1), '}', 1) END AS inner_text
  FROM platforms
), pieces AS (
  SELECT platform_id, inner_text,
         unnest(string_split(replace(inner_text, '"', ''), ',')) AS piece,
         generate_subscripts(string_split(replace(inner_text, '"', ''), ','), 1) AS n
  FROM t WHERE inner_text IS NOT NULL
), kept AS (
  SELECT platform_id, inner_text, trim(piece) AS country, n FROM pieces WHERE trim(piece) <> ''
)
SELECT platform_id, CAST(row_number() OVER (PARTITION BY platform_id ORDER BY n) AS INTEGER) AS position,
       country, nullif(replace(replace(inner_text, '"', ''), ',', ', '), '') AS countries
FROM kept
