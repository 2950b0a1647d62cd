WITH v AS (
  SELECT pc.policy_locator, pc.peril_locator, pc.premium, pc.end_timestamp,
         CAST(floor((1669100400000 - pc.start_timestamp) / 86400000.0) AS HUGEINT) AS d_run,
         CAST(floor((pc.end_timestamp - pc.start_timestamp) / 86400000.0) AS HUGEINT) AS d_all
  FROM peril_characteristics pc
  WHERE pc.issued_timestamp < 1669100400000 AND pc.start_timestamp < 1669100400000
    AND (pc.replaced_timestamp IS NULL OR pc.replaced_timestamp > 1669100400000)
    AND EXISTS (SELECT 1 FROM policy p WHERE p.locator = pc.policy_locator)),
e AS (
  SELECT policy_locator, peril_locator,
    CASE WHEN end_timestamp <= 1669100400000 THEN CAST(premium AS DECIMAL(38,6))
         WHEN d_all = 0 THEN NULL
         ELSE CAST(sign(CAST(premium * 100 AS HUGEINT) * d_run)
              * ((2 * abs(CAST(premium * 100 AS HUGEINT) * d_run * 10000) + d_all) // (2 * d_all)) AS DECIMAL(38,0))
              / 1000000 END AS earned
  FROM v)
SELECT policy_locator, peril_locator, CAST(sum(earned) AS DECIMAL(38,6)) AS earned_premium
FROM e GROUP BY policy_locator, peril_locator
