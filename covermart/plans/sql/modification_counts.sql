SELECT policy_locator, type AS modification_type, count(type) AS count
FROM policy_modification GROUP BY policy_locator, type
