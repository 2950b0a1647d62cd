WITH month AS (
  SELECT strftime(d, '%Y-%m') AS month, epoch_ms(d) + 25200000 AS t0, epoch_ms(d + INTERVAL 1 MONTH) + 25200000 AS t1
  FROM (SELECT unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS d)),
version AS (
  SELECT p.product_name, p.currency, v.* FROM peril_characteristics v JOIN policy p ON p.locator = v.policy_locator
  WHERE v.issued_timestamp IS NOT NULL),
instant AS (SELECT t0 AS t FROM month UNION SELECT t1 FROM month),
recorded AS (  -- each version at each month's first instant, in cents
  SELECT v.locator, v.product_name, v.currency, t, issued_timestamp < t AND coalesce(replaced_timestamp > t, true) AS kept,
         CASE WHEN t <= start_timestamp THEN 0 WHEN t >= end_timestamp THEN (premium * 100)::HUGEINT
              ELSE sign(premium)::HUGEINT * ((2 * abs(premium * 100)::HUGEINT * (t - start_timestamp) + (end_timestamp - start_timestamp))
                                    // (2 * (end_timestamp - start_timestamp))) END AS earned
  FROM version v CROSS JOIN instant),
summed AS (
  SELECT a.product_name, a.currency, m.month, sum(b.earned - a.earned) FILTER (b.kept) AS now,
         coalesce(sum(a.earned) FILTER (b.kept), 0) - coalesce(sum(a.earned) FILTER (a.kept), 0) AS prior
  FROM month m JOIN recorded a ON a.t = m.t0 JOIN recorded b ON b.t = m.t1 AND b.locator = a.locator GROUP BY ALL)
SELECT product_name, currency, month, (coalesce(now, 0)::DECIMAL(30, 0) / 100)::DECIMAL(28, 2) AS earned_current,
       (prior::DECIMAL(30, 0) / 100)::DECIMAL(28, 2) AS earned_prior,
       ((coalesce(now, 0) + prior)::DECIMAL(30, 0) / 100)::DECIMAL(28, 2) AS earned_booked
FROM summed
