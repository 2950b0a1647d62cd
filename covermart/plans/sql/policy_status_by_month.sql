WITH months AS (SELECT strftime(m, '%Y-%m') AS month, CAST(epoch(m) AS BIGINT) * 1000 + 25200000 AS t
  FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) r(m)),
mods AS (SELECT m.policy_locator, months.month, months.t, m.type,
           row_number() OVER (PARTITION BY m.policy_locator, months.month
             ORDER BY m.effective_timestamp DESC, m.issued_timestamp DESC NULLS LAST, m.locator DESC) AS rn
         FROM policy_modification m JOIN months ON m.effective_timestamp <= months.t
         WHERE m.type IN ('create', 'cancel', 'lapse', 'reinstate')),
st AS (SELECT mods.policy_locator, mods.month, p.product_name,
         CASE WHEN EXISTS (SELECT 1 FROM unnest(coalesce(p.grace_periods, [])) AS u(g)
                           WHERE g.start_timestamp <= mods.t AND g.end_timestamp >= mods.t AND g.settled_timestamp IS NULL)
              THEN 'in grace period'
              WHEN mods.type = 'create' THEN 'issued' WHEN mods.type = 'cancel' THEN 'cancelled'
              WHEN mods.type = 'lapse' THEN 'lapsed' WHEN mods.type = 'reinstate' THEN 'reinstated' END AS current_status
       FROM mods LEFT JOIN policy p ON p.locator = mods.policy_locator WHERE mods.rn = 1)
SELECT month, product_name, current_status, count(*) AS policy_count FROM st GROUP BY ALL
