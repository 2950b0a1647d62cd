SELECT locator, peril_locator, policy_locator, premium, start_timestamp, end_timestamp, created_timestamp, replaced_timestamp
FROM peril_characteristics
WHERE start_timestamp <= 1669100400000 AND end_timestamp > 1669100400000
  AND created_timestamp <= 1656658800000 AND (replaced_timestamp IS NULL OR replaced_timestamp > 1656658800000)
