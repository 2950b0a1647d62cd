WITH ft AS (SELECT DISTINCT * FROM financial_transaction WHERE type = 'commission')
SELECT commission_recipient, strftime(DATE '1970-01-01' + CAST(floor((posted_timestamp - 25200000) / 86400000.0) AS INTEGER), '%Y-%m') AS month, -sum(amount) AS commission_amount,
       count(*) AS line_count, count(DISTINCT policy_locator) AS policy_count
FROM ft GROUP BY ALL
