WITH f AS (SELECT DISTINCT * FROM characteristics_field
  WHERE NOT is_group AND field_name IN ('year', 'year_built', 'square_feet', 'coverage_amount', 'deductible', 'limit')),
t AS (SELECT *, regexp_replace(field_value, '^\s+|\s+$', '', 'g') AS v FROM f)
SELECT id, level, characteristics_locator, field_name, field_value,
  CASE WHEN field_value IS NULL THEN 'null' WHEN v = '' THEN 'empty' ELSE 'not_integer' END AS reason
FROM t WHERE field_value IS NULL OR v = '' OR NOT regexp_full_match(v, '[0-9]+')
