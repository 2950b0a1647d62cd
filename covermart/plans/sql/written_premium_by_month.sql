SELECT p.product_name, p.currency, strftime(DATE '1970-01-01' + CAST(floor((pc.issued_timestamp - 25200000) / 86400000.0) AS INTEGER), '%Y-%m') AS month,
       sum(pc.premium) AS gwp, count(*) AS version_count
FROM peril_characteristics pc JOIN policy p ON p.locator = pc.policy_locator
WHERE pc.issued_timestamp IS NOT NULL AND pc.replaced_timestamp IS NULL
GROUP BY ALL
