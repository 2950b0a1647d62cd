WITH cl AS (SELECT product_name, count(*) AS claims FROM claim
  WHERE created_timestamp >= 1641020400000 AND created_timestamp < 1672556400000 AND NOT discarded GROUP BY 1),
ex AS (SELECT p.product_name, sum(greatest(least(ec.end_timestamp, 1672556400000) - greatest(ec.start_timestamp, 1641020400000), 0)) / (365 * 86400000.0) AS ey
  FROM exposure_characteristics ec JOIN policy p ON p.locator = ec.policy_locator
  WHERE ec.issued_timestamp IS NOT NULL AND ec.replaced_timestamp IS NULL GROUP BY 1),
j AS (SELECT coalesce(cl.product_name, ex.product_name) AS product_name, coalesce(cl.claims, 0) AS claims,
             coalesce(ex.ey, 0.0) AS exposure_years FROM cl FULL JOIN ex ON ex.product_name = cl.product_name)
SELECT product_name, claims, exposure_years, CASE WHEN exposure_years <> 0 THEN claims / exposure_years END AS frequency
FROM j WHERE claims <> 0 OR exposure_years <> 0
