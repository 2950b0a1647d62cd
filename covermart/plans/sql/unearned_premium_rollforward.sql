WITH w AS (
  SELECT p.product_name, p.currency,
         strftime(DATE '1970-01-01' + CAST(floor((pc.issued_timestamp - 25200000) / 86400000.0) AS INTEGER), '%Y-%m') AS month,
         sum(pc.premium) AS written
  FROM peril_characteristics pc JOIN policy p ON p.locator = pc.policy_locator
  WHERE pc.issued_timestamp IS NOT NULL AND pc.replaced_timestamp IS NULL GROUP BY ALL),
v AS (
  SELECT p.product_name, p.currency, pc.premium, pc.start_timestamp AS s, pc.end_timestamp AS e
  FROM peril_characteristics pc JOIN policy p ON p.locator = pc.policy_locator
  WHERE pc.issued_timestamp IS NOT NULL AND pc.replaced_timestamp IS NULL AND pc.end_timestamp > pc.start_timestamp),
months AS (
  SELECT strftime(m, '%Y-%m') AS month, CAST(epoch(m) AS BIGINT) * 1000 + 25200000 AS ms,
         CAST(epoch(m + INTERVAL 1 MONTH) AS BIGINT) * 1000 + 25200000 AS me
  FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2035-01-01', INTERVAL 1 MONTH) t(m)),
ea AS (
  SELECT v.product_name, v.currency, months.month,
         sum(CAST(v.premium AS DOUBLE) * (least(v.e, months.me) - greatest(v.s, months.ms)) / (v.e - v.s)) AS earned
  FROM v JOIN months ON months.ms < v.e AND months.me > v.s GROUP BY ALL),
j AS (
  SELECT coalesce(w.product_name, ea.product_name) AS product_name, coalesce(w.currency, ea.currency) AS currency,
         coalesce(w.month, ea.month) AS month, coalesce(w.written, 0) AS written_premium,
         coalesce(ea.earned, 0.0) AS earned_premium
  FROM w FULL JOIN ea ON ea.product_name = w.product_name AND ea.currency = w.currency AND ea.month = w.month),
r AS (
  SELECT *, sum(CAST(written_premium AS DOUBLE)) OVER (PARTITION BY product_name, currency ORDER BY month)
            - sum(earned_premium) OVER (PARTITION BY product_name, currency ORDER BY month) AS closing_unearned
  FROM j)
SELECT product_name, currency, month, round(closing_unearned - CAST(written_premium AS DOUBLE) + earned_premium, 6) AS opening_unearned,
       written_premium, earned_premium, round(closing_unearned, 6) AS closing_unearned
FROM r
