SELECT * FROM policy
WHERE issued_timestamp IS NOT NULL AND cancellation_timestamp IS NULL
  AND lower(payment_schedule_name) = 'monthly'
  AND policy_start_timestamp < 1669100400000 AND policy_end_timestamp > 1669100400000
