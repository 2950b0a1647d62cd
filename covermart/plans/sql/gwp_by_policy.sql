SELECT w.policy_locator, sum(w.premium) AS gwp FROM (SELECT pc.* FROM peril_characteristics pc
  WHERE pc.replaced_timestamp IS NULL AND pc.issued_timestamp >= 1669100400000 AND pc.issued_timestamp < 1671692400000
    AND EXISTS (SELECT 1 FROM policy p WHERE p.locator = pc.policy_locator)) w GROUP BY w.policy_locator
