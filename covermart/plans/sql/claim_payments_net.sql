SELECT sc.claim_locator, cp.reserve_type,
  coalesce(sum(cp.amount) FILTER (WHERE cp.reversed_locator IS NULL), 0) AS gross_amount,
  coalesce(sum(cp.amount) FILTER (WHERE cp.reversed_locator IS NOT NULL), 0) AS reversed_amount,
  sum(cp.amount) AS net_amount,
  count(*) FILTER (WHERE cp.reversed_locator IS NULL) AS payable_count,
  count(*) FILTER (WHERE cp.reversed_locator IS NOT NULL) AS reversal_count
FROM claim_payable cp JOIN sub_claim sc ON sc.locator = cp.sub_claim_locator GROUP BY ALL
