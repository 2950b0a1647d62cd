WITH ft AS (SELECT DISTINCT * FROM financial_transaction WHERE type = 'premium'),
b AS (SELECT peril_characteristics_locator, sum(amount) AS s, count(*) AS n FROM ft GROUP BY 1)
SELECT pc.locator AS peril_characteristics_locator, pc.policy_locator, pc.premium,
       coalesce(b.s, 0) AS ledger_premium, coalesce(b.n, 0) AS line_count,
       coalesce(b.s, 0) - pc.premium AS difference, pc.replaced_timestamp IS NOT NULL AS replaced
FROM peril_characteristics pc LEFT JOIN b ON b.peril_characteristics_locator = pc.locator
WHERE pc.issued_timestamp IS NOT NULL
