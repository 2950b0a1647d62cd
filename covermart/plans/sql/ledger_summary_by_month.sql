WITH ft AS (SELECT DISTINCT * FROM financial_transaction)
SELECT strftime(DATE '1970-01-01' + CAST(floor((ft.posted_timestamp - 25200000) / 86400000.0) AS INTEGER), '%Y-%m') AS month, p.product_name, p.currency, ft.type,
       CASE WHEN ft.type = 'tax' THEN ft.tax_name WHEN ft.type = 'fee' THEN ft.fee_name END AS detail_name,
       sum(ft.amount) AS amount, count(*) AS line_count,
       coalesce(sum(ft.amount) FILTER (WHERE ft.invoice_locator IS NULL), 0) AS uninvoiced_amount
FROM ft JOIN policy p ON p.locator = ft.policy_locator GROUP BY ALL
