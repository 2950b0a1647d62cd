SELECT c.locator AS claim_locator, c.product_name, c.discarded,
  CAST(coalesce(len(c.versions), 0) AS INTEGER) AS version_count,
  (SELECT x.claim_status FROM unnest(c.versions) AS u(x) ORDER BY x.id DESC LIMIT 1) AS latest_status,
  c.created_timestamp - (SELECT x.incident_timestamp FROM unnest(c.versions) AS u(x) ORDER BY x.id DESC LIMIT 1) AS report_lag_ms,
  (SELECT min(x.created_timestamp) FROM unnest(c.versions) AS u(x) WHERE x.claim_status = 'closed') AS first_closed_timestamp,
  CAST(floor(((SELECT min(x.created_timestamp) FROM unnest(c.versions) AS u(x) WHERE x.claim_status = 'closed')
        - c.created_timestamp) / 86400000.0) AS BIGINT) AS days_to_close
FROM claim c
