SELECT p.locator AS policy_locator, p.product_name, CAST(count(*) AS INTEGER) AS grace_count,
       min(g.start_timestamp) AS grace_start, max(g.end_timestamp) AS grace_end,
       CAST(floor((max(g.end_timestamp) - 1669100400000) / 86400000.0) AS BIGINT) AS days_left
FROM policy p, unnest(p.grace_periods) AS t(g)
WHERE g.start_timestamp <= 1669100400000 AND g.end_timestamp >= 1669100400000 AND g.settled_timestamp IS NULL
GROUP BY p.locator, p.product_name
