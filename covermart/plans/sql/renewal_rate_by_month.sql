WITH expiring AS (
  SELECT locator, product_name, strftime(make_timestamp((policy_end_timestamp - 25200000) * 1000), '%Y-%m') AS month
  FROM policy WHERE issued_timestamp IS NOT NULL AND coalesce(cancellation_timestamp >= policy_end_timestamp, true)),
taken AS (
  SELECT policy_locator, premium FROM renewal_offer WHERE accepted_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY policy_locator ORDER BY accepted_timestamp DESC, locator DESC) = 1),
old AS (
  SELECT policy_locator, sum(premium) AS premium FROM peril_characteristics
  WHERE issued_timestamp IS NOT NULL AND replaced_timestamp IS NULL GROUP BY policy_locator),
counted AS (
  SELECT e.product_name, e.month, count(*) AS expiring_count,
         count(*) FILTER (e.locator IN (SELECT policy_locator FROM renewal_offer)) AS offered_count,
         count(t.policy_locator) AS renewed_count,
         coalesce(sum(o.premium) FILTER (t.policy_locator IS NOT NULL), 0)::DECIMAL(28, 2) AS old_premium,
         coalesce(sum(t.premium), 0)::DECIMAL(28, 2) AS new_premium
  FROM expiring e LEFT JOIN taken t ON t.policy_locator = e.locator LEFT JOIN old o ON o.policy_locator = e.locator
  GROUP BY ALL)
SELECT product_name, month, expiring_count, offered_count, renewed_count, renewed_count / expiring_count AS renewal_rate,
       old_premium, new_premium, CASE WHEN old_premium <> 0 THEN new_premium::DOUBLE / old_premium::DOUBLE - 1 END AS premium_change
FROM counted
