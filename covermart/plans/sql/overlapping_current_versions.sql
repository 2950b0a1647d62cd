SELECT a.peril_locator, a.locator AS locator_a, b.locator AS locator_b,
  least(a.end_timestamp, b.end_timestamp) - greatest(a.start_timestamp, b.start_timestamp) AS overlap_ms
FROM peril_characteristics a JOIN peril_characteristics b ON a.peril_locator = b.peril_locator AND a.locator < b.locator
WHERE a.replaced_timestamp IS NULL AND b.replaced_timestamp IS NULL
  AND a.start_timestamp < b.end_timestamp AND b.start_timestamp < a.end_timestamp
  AND a.end_timestamp > a.start_timestamp AND b.end_timestamp > b.start_timestamp
