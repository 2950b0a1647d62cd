SELECT w.premium, p.product_name, p.locator AS policy_locator, e.name AS exposure_name,
       x.pr.name AS peril_name, w.locator AS peril_characteristics_locator
FROM (SELECT pc.* FROM peril_characteristics pc
  WHERE pc.replaced_timestamp IS NULL AND pc.issued_timestamp >= 1669100400000 AND pc.issued_timestamp < 1671692400000
    AND EXISTS (SELECT 1 FROM policy p WHERE p.locator = pc.policy_locator)) w
JOIN policy p ON p.locator = w.policy_locator
JOIN exposure_characteristics ec ON ec.locator = w.exposure_characteristics_locator
JOIN exposure e ON e.locator = ec.exposure_locator
JOIN (SELECT u.pr FROM exposure e2, unnest(e2.perils) AS u(pr)) x ON x.pr.locator = w.peril_locator
