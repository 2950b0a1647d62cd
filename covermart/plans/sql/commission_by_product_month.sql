WITH ft AS (SELECT DISTINCT * FROM financial_transaction WHERE type = 'commission')
SELECT p.product_name, ft.commission_recipient,
       strftime(DATE '1970-01-01' + CAST(floor((ft.posted_timestamp - 25200000) / 86400000.0) AS INTEGER), '%Y-%m') AS month,
       -sum(ft.amount) AS commission_amount, count(*) AS line_count, count(DISTINCT ft.policy_locator) AS policy_count
FROM ft JOIN policy p ON p.locator = ft.policy_locator
GROUP BY ALL
