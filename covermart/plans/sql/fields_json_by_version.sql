SELECT level, characteristics_locator, CAST(to_json(list(json_object('parent_name', coalesce(parent_name, ''), 'parent_locator', coalesce(parent_locator, ''), 'field_name', field_name, 'id', id, 'field_value', field_value) ORDER BY id)) AS VARCHAR) AS fields
FROM (SELECT DISTINCT * FROM characteristics_field WHERE NOT is_group) f GROUP BY level, characteristics_locator
