WITH mods AS (
  SELECT policy_locator, type, row_number() OVER (PARTITION BY policy_locator
         ORDER BY effective_timestamp DESC, issued_timestamp DESC NULLS LAST, locator DESC) AS rn
  FROM policy_modification
  WHERE type IN ('create', 'cancel', 'lapse', 'reinstate') AND effective_timestamp <= 1669100400000),
graces AS (
  SELECT DISTINCT p.locator AS policy_locator FROM policy p, unnest(p.grace_periods) AS t(g)
  WHERE g.start_timestamp <= 1669100400000 AND g.end_timestamp >= 1669100400000 AND g.settled_timestamp IS NULL)
SELECT m.policy_locator,
       CASE WHEN g.policy_locator IS NOT NULL THEN 'in grace period'
            WHEN m.type = 'create' THEN 'issued' WHEN m.type = 'cancel' THEN 'cancelled'
            WHEN m.type = 'lapse' THEN 'lapsed' WHEN m.type = 'reinstate' THEN 'reinstated' END AS current_status
FROM mods m LEFT JOIN graces g ON g.policy_locator = m.policy_locator
WHERE m.rn = 1
