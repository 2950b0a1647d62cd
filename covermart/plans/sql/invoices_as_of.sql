SELECT i.locator, i.policy_locator, i.id FROM invoice i JOIN policy p ON p.locator = i.policy_locator
WHERE i.created_timestamp <= 1641020400000 ORDER BY i.id
