WITH f AS (SELECT DISTINCT * FROM characteristics_field WHERE NOT is_group),
g AS (SELECT level, characteristics_locator, parent_name, parent_locator, min(id) AS mid FROM f
      WHERE parent_name IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY level, characteristics_locator, parent_name ORDER BY mid) AS k FROM g),
n AS (SELECT f.level, f.characteristics_locator, f.id, f.field_value,
        CASE WHEN f.parent_name IS NULL THEN f.field_name ELSE f.parent_name || '[' || k.k || '].' || f.field_name END AS flat
      FROM f LEFT JOIN k ON k.level = f.level AND k.characteristics_locator = f.characteristics_locator
        AND k.parent_name = f.parent_name AND k.parent_locator IS NOT DISTINCT FROM f.parent_locator),
v AS (SELECT level, characteristics_locator, flat, string_agg(field_value, ',' ORDER BY id) AS val FROM n GROUP BY ALL)
SELECT level, characteristics_locator, map(list(flat), list(val)) AS fields FROM v GROUP BY ALL
