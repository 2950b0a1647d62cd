WITH mk AS (
  SELECT characteristics_locator, arg_max(field_value, id) AS v FROM characteristics_field
  WHERE level = 'exposure' AND parent_name IS NULL AND field_name = 'make' AND NOT is_group GROUP BY 1)
SELECT p.product_name, regexp_replace(mk.v, '^\s+|\s+$', '', 'g') AS make, count(DISTINCT e.locator) AS vehicles
FROM exposure_characteristics ec JOIN exposure e ON e.locator = ec.exposure_locator
JOIN policy p ON p.locator = e.policy_locator
LEFT JOIN mk ON mk.characteristics_locator = ec.locator
WHERE ec.replaced_timestamp IS NULL AND ec.start_timestamp <= 1669100400000 AND ec.end_timestamp > 1669100400000 AND e.name = 'vehicle'
GROUP BY ALL
