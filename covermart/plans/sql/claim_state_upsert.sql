SELECT c.locator AS claim_locator, c.policy_locator, c.product_name, c.discarded,
  v.id AS version_id, v.claim_status, v.created_timestamp AS status_timestamp, v.incident_timestamp, v.notification_timestamp
FROM claim c, LATERAL (SELECT x.* FROM unnest(c.versions) AS u(x) ORDER BY x.created_timestamp DESC, x.id DESC LIMIT 1) AS v
