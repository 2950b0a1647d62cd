WITH ft AS (SELECT DISTINCT * FROM financial_transaction),
lines AS (
  SELECT i.policy_locator, ft.amount, (ft.end_timestamp - ft.start_timestamp) AS period,
         CAST(greatest(ft.end_timestamp - 1669100400000, 0) AS HUGEINT) AS remaining
  FROM ft JOIN invoice i ON i.locator = ft.invoice_locator
  WHERE ft.type = 'premium' AND i.created_timestamp <= 1669100400000),
rounded AS (
  SELECT policy_locator, amount,
    CASE WHEN period > 0 THEN CAST(sign(CAST(amount * 100 AS HUGEINT))
         * ((2 * abs(CAST(amount * 100 AS HUGEINT) * remaining) + period) // (2 * period)) AS DECIMAL(38,0)) / 100
    END AS unearned
  FROM lines)
SELECT p.product_name, p.currency, CAST(sum(r.amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(r.amount - r.unearned) AS DECIMAL(28,2)) AS earned_amount,
       CAST(sum(r.unearned) AS DECIMAL(28,2)) AS unearned_amount, count(DISTINCT r.policy_locator) AS policy_count
FROM rounded r JOIN policy p ON p.locator = r.policy_locator
GROUP BY p.product_name, p.currency
