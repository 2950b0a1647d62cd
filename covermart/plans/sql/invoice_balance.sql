WITH ft AS (SELECT DISTINCT * FROM financial_transaction),
b AS (SELECT invoice_locator, sum(amount) AS s, count(*) AS n FROM ft GROUP BY 1)
SELECT i.locator AS invoice_locator, i.policy_locator, i.status, coalesce(b.s, 0) AS billed_amount, coalesce(b.n, 0) AS line_count,
  CAST(len(list_filter(coalesce(i.payments, []), lambda x: x.reverse_timestamp IS NULL)) AS INTEGER) AS live_payment_count,
  CAST(len(list_filter(coalesce(i.payments, []), lambda x: x.reverse_timestamp IS NOT NULL)) AS INTEGER) AS reversed_payment_count,
  list_min(list_transform(list_filter(coalesce(i.payments, []), lambda x: x.reverse_timestamp IS NULL), lambda x: x.posted_timestamp)) AS first_live_payment_timestamp
FROM invoice i LEFT JOIN b ON b.invoice_locator = i.locator
