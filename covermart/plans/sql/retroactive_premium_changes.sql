WITH s AS (
  SELECT policy_locator,
    coalesce(sum(premium) FILTER (WHERE created_timestamp <= 1656658800000 AND (replaced_timestamp IS NULL OR replaced_timestamp > 1656658800000)), 0) AS premium_t1,
    coalesce(sum(premium) FILTER (WHERE created_timestamp <= 1669100400000 AND (replaced_timestamp IS NULL OR replaced_timestamp > 1669100400000)), 0) AS premium_t2
  FROM peril_characteristics GROUP BY policy_locator)
SELECT policy_locator, premium_t1, premium_t2, premium_t2 - premium_t1 AS change FROM s WHERE premium_t1 <> premium_t2
