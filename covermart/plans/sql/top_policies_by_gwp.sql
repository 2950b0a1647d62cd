WITH g AS (SELECT w.policy_locator, sum(w.premium) AS gwp FROM (SELECT pc.* FROM peril_characteristics pc
  WHERE pc.replaced_timestamp IS NULL AND pc.issued_timestamp >= 1669100400000 AND pc.issued_timestamp < 1671692400000
    AND EXISTS (SELECT 1 FROM policy p WHERE p.locator = pc.policy_locator)) w GROUP BY w.policy_locator),
r AS (SELECT p.product_name, g.policy_locator, g.gwp,
        row_number() OVER (PARTITION BY p.product_name ORDER BY g.gwp DESC, g.policy_locator ASC) AS rank
      FROM g JOIN policy p ON p.locator = g.policy_locator)
SELECT product_name, CAST(rank AS INTEGER) AS rank, policy_locator, gwp FROM r WHERE rank <= 10
