SELECT level, parent_name, field_name, count(*) AS row_count, count(DISTINCT characteristics_locator) AS owner_count,
  count(*) FILTER (WHERE field_value IS NULL) AS null_count, count(DISTINCT field_value) AS distinct_values,
  CAST(max(length(field_value)) AS INTEGER) AS max_length
FROM (SELECT DISTINCT * FROM characteristics_field WHERE NOT is_group) f GROUP BY ALL
