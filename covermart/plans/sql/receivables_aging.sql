WITH ft AS (SELECT DISTINCT * FROM financial_transaction),
b AS (SELECT invoice_locator, sum(amount) AS s FROM ft GROUP BY 1),
o AS (SELECT i.* FROM invoice i
      WHERE i.created_timestamp <= 1669100400000 AND i.status <> 'written_off'
        AND NOT EXISTS (SELECT 1 FROM unnest(coalesce(i.payments, [])) AS u(x)
                        WHERE x.reverse_timestamp IS NULL AND x.posted_timestamp <= 1669100400000))
SELECT p.product_name, p.currency,
  CASE WHEN 1669100400000 - o.due_timestamp <= 0 THEN 'current'
       WHEN 1669100400000 - o.due_timestamp <= 2592000000 THEN '1-30'
       WHEN 1669100400000 - o.due_timestamp <= 5184000000 THEN '31-60'
       WHEN 1669100400000 - o.due_timestamp <= 7776000000 THEN '61-90' ELSE '90+' END AS bucket,
  count(*) AS invoice_count, coalesce(sum(b.s), 0) AS billed_amount
FROM o JOIN policy p ON p.locator = o.policy_locator LEFT JOIN b ON b.invoice_locator = o.locator
GROUP BY ALL
