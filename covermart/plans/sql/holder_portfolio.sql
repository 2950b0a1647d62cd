WITH prem AS (
  SELECT policy_locator, sum(premium) AS premium FROM peril_characteristics
  WHERE replaced_timestamp IS NULL AND issued_timestamp IS NOT NULL GROUP BY policy_locator),
cl AS (SELECT policy_locator, count(*) AS n FROM claim GROUP BY policy_locator)
SELECT p.policyholder_locator, count(*) AS policy_count, count(p.issued_timestamp) AS issued_policy_count,
       count(DISTINCT p.product_name) AS product_count,
       CAST(coalesce(sum(prem.premium), 0) AS DECIMAL(28,2)) AS current_premium,
       CAST(coalesce(sum(cl.n), 0) AS BIGINT) AS claim_count, min(p.policy_start_timestamp) AS first_start
FROM policy p LEFT JOIN prem ON prem.policy_locator = p.locator LEFT JOIN cl ON cl.policy_locator = p.locator
GROUP BY p.policyholder_locator
