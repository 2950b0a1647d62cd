SELECT strftime(DATE '1970-01-01' + CAST(floor((m.effective_timestamp - 25200000) / 86400000.0) AS INTEGER), '%Y-%m') AS month, p.product_name, m.type AS modification_type,
       count(*) AS modification_count, count(m.issued_timestamp) AS issued_count,
       count(DISTINCT m.policy_locator) AS policy_count
FROM policy_modification m JOIN policy p ON p.locator = m.policy_locator
GROUP BY ALL
