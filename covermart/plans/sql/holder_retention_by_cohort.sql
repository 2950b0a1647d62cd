WITH cover AS (
  SELECT policyholder_locator AS holder, policy_start_timestamp - 25200000 AS s,
         least(policy_end_timestamp, cancellation_timestamp) - 25200000 AS e
  FROM policy WHERE issued_timestamp IS NOT NULL),
active AS (
  SELECT DISTINCT holder, unnest(generate_series(date_trunc('month', make_timestamp(s * 1000)), make_timestamp((e - 1) * 1000), INTERVAL 1 MONTH)) AS month
  FROM cover WHERE e > s),
first AS (SELECT holder, min(month) AS cohort FROM active GROUP BY holder),
size AS (SELECT cohort, count(*) AS n FROM first GROUP BY cohort)
SELECT strftime(f.cohort, '%Y-%m') AS cohort, CAST(date_diff('month', f.cohort, a.month) AS INTEGER) AS months_since,
       count(*) AS active_holders, any_value(s.n) AS cohort_size, count(*) / any_value(s.n) AS retention
FROM active a JOIN first f USING (holder) JOIN size s ON s.cohort = f.cohort
GROUP BY f.cohort, a.month
