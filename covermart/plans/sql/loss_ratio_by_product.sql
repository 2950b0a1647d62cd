WITH paid AS (
  SELECT c.product_name, sum(cp.amount) AS paid FROM claim_payable cp JOIN sub_claim sc ON sc.locator = cp.sub_claim_locator
  JOIN claim c ON c.locator = sc.claim_locator WHERE cp.created_timestamp >= 1641020400000 AND cp.created_timestamp < 1672556400000 GROUP BY 1),
earned AS (
  SELECT p.product_name, sum(CAST(pc.premium AS DOUBLE) * greatest(least(pc.end_timestamp, 1672556400000) - greatest(pc.start_timestamp, 1641020400000), 0)
                             / (pc.end_timestamp - pc.start_timestamp)) AS earned
  FROM peril_characteristics pc JOIN policy p ON p.locator = pc.policy_locator
  WHERE pc.issued_timestamp IS NOT NULL AND pc.replaced_timestamp IS NULL AND pc.end_timestamp > pc.start_timestamp GROUP BY 1),
j AS (SELECT coalesce(paid.product_name, earned.product_name) AS product_name, coalesce(paid.paid, 0) AS paid_amount,
             coalesce(earned.earned, 0.0) AS earned_premium FROM paid FULL JOIN earned ON earned.product_name = paid.product_name)
SELECT product_name, paid_amount, earned_premium,
       CASE WHEN earned_premium <> 0 THEN CAST(paid_amount AS DOUBLE) / earned_premium END AS loss_ratio
FROM j WHERE paid_amount <> 0 OR earned_premium <> 0
