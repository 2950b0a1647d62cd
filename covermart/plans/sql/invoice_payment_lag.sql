WITH i AS (
  SELECT inv.*, list_min(list_transform(list_filter(coalesce(inv.payments, []), lambda x: x.reverse_timestamp IS NULL),
                                         lambda x: x.posted_timestamp)) AS first_paid
  FROM invoice inv)
SELECT p.product_name, strftime(DATE '1970-01-01' + CAST(floor((i.created_timestamp - 25200000) / 86400000.0) AS INTEGER), '%Y-%m') AS month, count(*) AS invoice_count,
       count(i.first_paid) AS paid_count,
       avg((i.first_paid - i.created_timestamp) / 86400000.0) AS mean_days_to_pay,
       count(*) FILTER (WHERE i.first_paid > i.due_timestamp) AS late_count
FROM i JOIN policy p ON p.locator = i.policy_locator GROUP BY ALL
