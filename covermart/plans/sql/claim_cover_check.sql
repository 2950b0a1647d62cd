WITH incident AS (
  SELECT locator, list_sort(versions, 'DESC')[1].incident_timestamp AS at FROM claim),
asked AS (
  SELECT s.locator, s.claim_locator, s.policy_locator, s.peril_locator, i.at, p.cancellation_timestamp <= i.at AS late
  FROM sub_claim s LEFT JOIN incident i ON i.locator = s.claim_locator LEFT JOIN policy p ON p.locator = s.policy_locator)
SELECT a.locator AS sub_claim_locator, a.claim_locator, a.policy_locator, a.peril_locator, a.at AS incident_timestamp,
       CASE WHEN a.at IS NOT NULL THEN v.locator IS NOT NULL END AS covered,
       CASE WHEN a.at IS NOT NULL THEN coalesce(a.late, false) END AS after_cancellation,
       v.locator AS peril_characteristics_locator, v.premium
FROM asked a LEFT JOIN peril_characteristics v
  ON v.peril_locator = a.peril_locator AND v.issued_timestamp IS NOT NULL AND v.replaced_timestamp IS NULL
  AND v.start_timestamp <= a.at AND a.at < v.end_timestamp
QUALIFY row_number() OVER (PARTITION BY a.locator ORDER BY v.start_timestamp DESC NULLS LAST, v.locator DESC) = 1
