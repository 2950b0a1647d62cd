SELECT p.locator AS policy_locator, g.locator, g.start_timestamp, g.end_timestamp, g.settled_timestamp
FROM policy p, unnest(p.grace_periods) AS t(g)
