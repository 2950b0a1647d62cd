WITH version AS (
  SELECT 'policy' AS level, policy_locator AS entity, locator, start_timestamp FROM policy_characteristics WHERE replaced_timestamp IS NULL
  UNION ALL SELECT 'exposure', exposure_locator, locator, start_timestamp FROM exposure_characteristics WHERE replaced_timestamp IS NULL
  UNION ALL SELECT 'peril', peril_locator, locator, start_timestamp FROM peril_characteristics WHERE replaced_timestamp IS NULL),
step AS (
  SELECT *, lag(locator) OVER (PARTITION BY level, entity ORDER BY start_timestamp, locator) AS previous FROM version),
field AS (
  SELECT level, characteristics_locator AS owner, parent_name, parent_locator, field_name, string_agg(field_value, ',' ORDER BY id) AS value
  FROM (SELECT DISTINCT * FROM characteristics_field WHERE NOT is_group) GROUP BY ALL),
value AS (
  SELECT s.level, s.entity, s.locator, s.start_timestamp, f.parent_name, f.parent_locator, f.field_name, NULL AS old_value, f.value AS new_value
  FROM step s JOIN field f ON f.level = s.level AND f.owner = s.locator WHERE s.previous IS NOT NULL
  UNION ALL
  SELECT s.level, s.entity, s.locator, s.start_timestamp, f.parent_name, f.parent_locator, f.field_name, f.value, NULL
  FROM step s JOIN field f ON f.level = s.level AND f.owner = s.previous)
SELECT level, entity AS entity_locator, locator AS characteristics_locator, start_timestamp AS changed_at,
       parent_name, parent_locator, field_name, max(old_value) AS old_value, max(new_value) AS new_value
FROM value GROUP BY ALL
HAVING max(old_value) IS DISTINCT FROM max(new_value)
