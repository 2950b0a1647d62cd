WITH month AS (
  SELECT m AS month, epoch_ms(m) + 25200000 AS opening, epoch_ms(m + INTERVAL 1 MONTH) + 25200000 AS closing
  FROM (SELECT unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m)),
instant AS (SELECT opening AS t FROM month UNION SELECT closing FROM month),
event AS (
  SELECT i.t, e.policy_locator, arg_max(e.type, row(e.effective_timestamp, coalesce(e.issued_timestamp, -1), e.locator)) AS type
  FROM instant i JOIN policy_modification e ON e.effective_timestamp <= i.t
  WHERE e.type IN ('create', 'cancel', 'lapse', 'reinstate') GROUP BY ALL),
state AS (
  SELECT i.t, p.locator, p.product_name, p.policy_start_timestamp AS begun, e.type,
         p.issued_timestamp IS NOT NULL AND p.policy_start_timestamp <= i.t AND i.t < p.policy_end_timestamp
         AND coalesce(e.type NOT IN ('cancel', 'lapse'), true) AS live
  FROM instant i CROSS JOIN policy p LEFT JOIN event e ON e.t = i.t AND e.policy_locator = p.locator)
SELECT strftime(m.month, '%Y-%m') AS month, a.product_name,
       count(*) FILTER (a.live) AS opening_count,
       count(*) FILTER (NOT a.live AND b.live AND b.begun > m.opening) AS new_count,
       count(*) FILTER (NOT a.live AND b.live AND b.begun <= m.opening) AS reinstated_count,
       count(*) FILTER (a.live AND NOT b.live AND b.type = 'cancel') AS cancelled_count,
       count(*) FILTER (a.live AND NOT b.live AND b.type = 'lapse') AS lapsed_count,
       count(*) FILTER (a.live AND NOT b.live AND coalesce(b.type NOT IN ('cancel', 'lapse'), true)) AS expired_count,
       count(*) FILTER (b.live) AS closing_count
FROM month m JOIN state a ON a.t = m.opening JOIN state b ON b.t = m.closing AND b.locator = a.locator
WHERE a.live OR b.live
GROUP BY m.month, a.product_name
