WITH event AS (
  SELECT policy_locator, effective_timestamp AS t, 'modified' AS event, locator AS source, name AS detail, NULL::DECIMAL(18, 2) AS amount FROM policy_modification
  UNION ALL SELECT locator, g.start_timestamp, 'grace started', g.locator, NULL, NULL FROM (SELECT locator, unnest(grace_periods) AS g FROM policy)
  UNION ALL SELECT locator, g.settled_timestamp, 'grace settled', g.locator, NULL, NULL FROM (SELECT locator, unnest(grace_periods) AS g FROM policy)
  UNION ALL SELECT policy_locator, created_timestamp, 'invoiced', locator, status, NULL FROM invoice
  UNION ALL SELECT policy_locator, p.posted_timestamp, 'paid', locator, NULL, NULL FROM (SELECT policy_locator, locator, unnest(payments) AS p FROM invoice)
  UNION ALL SELECT policy_locator, p.reverse_timestamp, 'payment reversed', locator, NULL, NULL FROM (SELECT policy_locator, locator, unnest(payments) AS p FROM invoice)
  UNION ALL SELECT policy_locator, created_timestamp, 'claimed', locator, NULL, NULL FROM claim
  UNION ALL SELECT policy_locator, v.created_timestamp, 'claim status', locator, v.claim_status, NULL FROM (SELECT policy_locator, locator, unnest(versions) AS v FROM claim)
  UNION ALL SELECT s.policy_locator, p.created_timestamp, 'claim paid', p.locator, p.reserve_type, p.amount FROM claim_payable p JOIN sub_claim s ON s.locator = p.sub_claim_locator
  UNION ALL SELECT policy_locator, created_timestamp, 'renewal offered', locator, NULL, premium FROM renewal_offer
  UNION ALL SELECT policy_locator, accepted_timestamp, 'renewal accepted', locator, NULL, premium FROM renewal_offer)
SELECT policy_locator,
       row_number() OVER (PARTITION BY policy_locator ORDER BY t, event, source NULLS FIRST, detail NULLS FIRST, amount NULLS FIRST) AS event_number,
       t AS event_timestamp, event, source AS source_locator, detail, amount
FROM event WHERE t IS NOT NULL
