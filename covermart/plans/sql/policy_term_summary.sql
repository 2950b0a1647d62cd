SELECT p.locator AS policy_locator, p.product_name,
  CAST(floor((p.policy_end_timestamp - p.policy_start_timestamp) / 86400000.0) AS BIGINT) AS term_days,
  (SELECT count(*) FROM exposure e WHERE e.policy_locator = p.locator) AS exposure_count,
  (SELECT coalesce(sum(len(e.perils)), 0) FROM exposure e WHERE e.policy_locator = p.locator) AS peril_count,
  (SELECT count(*) FROM peril_characteristics c WHERE c.policy_locator = p.locator) AS version_count,
  CAST((SELECT coalesce(sum(c.premium), 0) FROM peril_characteristics c
        WHERE c.policy_locator = p.locator AND c.replaced_timestamp IS NULL) AS DECIMAL(28,2)) AS current_premium,
  (SELECT count(*) FROM policy_modification m WHERE m.policy_locator = p.locator) AS modification_count,
  (SELECT count(*) FROM invoice i WHERE i.policy_locator = p.locator) AS invoice_count,
  (SELECT count(*) FROM claim c WHERE c.policy_locator = p.locator) AS claim_count
FROM policy p
