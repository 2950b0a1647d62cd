WITH v AS (
  SELECT p.product_name, p.currency, pc.premium, pc.start_timestamp AS s, pc.end_timestamp AS e
  FROM peril_characteristics pc JOIN policy p ON p.locator = pc.policy_locator
  WHERE pc.issued_timestamp IS NOT NULL AND pc.replaced_timestamp IS NULL AND pc.end_timestamp > pc.start_timestamp),
months AS (
  SELECT strftime(m, '%Y-%m') AS month,
         CAST(epoch(m) AS BIGINT) * 1000 + 25200000 AS ms, CAST(epoch(m + INTERVAL 1 MONTH) AS BIGINT) * 1000 + 25200000 AS me
  FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2035-01-01', INTERVAL 1 MONTH) t(m))
SELECT v.product_name, v.currency, months.month,
       sum(CAST(v.premium AS DOUBLE) * (least(v.e, months.me) - greatest(v.s, months.ms)) / (v.e - v.s)) AS earned_premium
FROM v JOIN months ON months.ms < v.e AND months.me > v.s
GROUP BY ALL
