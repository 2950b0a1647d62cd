WITH months AS (SELECT strftime(m, '%Y-%m') AS month, CAST(epoch(m) AS BIGINT) * 1000 + 25200000 AS t
  FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) r(m))
SELECT months.month, p.product_name, count(*) AS peril_versions, count(DISTINCT pc.policy_locator) AS policies,
       count(DISTINCT ec.exposure_locator) AS exposures, sum(pc.premium) AS premium
FROM peril_characteristics pc
JOIN exposure_characteristics ec ON ec.locator = pc.exposure_characteristics_locator
JOIN policy_characteristics polc ON polc.locator = pc.policy_characteristics_locator
JOIN policy p ON p.locator = pc.policy_locator
JOIN months ON pc.start_timestamp <= months.t AND pc.end_timestamp > months.t
  AND ec.start_timestamp <= months.t AND ec.end_timestamp > months.t
  AND polc.start_timestamp <= months.t AND polc.end_timestamp > months.t
WHERE pc.replaced_timestamp IS NULL AND ec.replaced_timestamp IS NULL AND polc.replaced_timestamp IS NULL
GROUP BY ALL
