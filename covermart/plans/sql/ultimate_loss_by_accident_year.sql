WITH payment AS (
  SELECT year(make_timestamp((list_sort(c.versions, 'DESC')[1].incident_timestamp - 25200000) * 1000)) AS a,
         year(make_timestamp((p.created_timestamp - 25200000) * 1000)) AS y, p.amount
  FROM claim_payable p JOIN sub_claim s ON s.locator = p.sub_claim_locator JOIN claim c ON c.locator = s.claim_locator),
used AS (SELECT * FROM payment WHERE a <= 2024 AND y <= 2024),
accident AS (SELECT DISTINCT a FROM used),
age AS (SELECT unnest(generate_series(0, (SELECT 2024 - min(a) FROM accident))) AS d),
paid AS (
  SELECT n.a, g.d, coalesce(sum(u.amount) FILTER (u.y <= n.a + g.d), 0) AS c
  FROM accident n JOIN age g ON n.a + g.d <= 2024 JOIN used u ON u.a = n.a GROUP BY ALL),
factor AS (
  SELECT b.d, CASE WHEN sum(b.c) = 0 THEN 1.0::DOUBLE ELSE sum(n.c)::DOUBLE / sum(b.c)::DOUBLE END AS f
  FROM paid b JOIN paid n ON n.a = b.a AND n.d = b.d + 1 GROUP BY b.d),
developed AS (
  SELECT p.a, p.c, coalesce((SELECT product(f) FROM factor WHERE factor.d >= 2024 - p.a), 1.0::DOUBLE) AS f
  FROM paid p WHERE p.d = 2024 - p.a)
SELECT CAST(a AS INTEGER) AS accident_year, CAST(c AS DECIMAL(28, 2)) AS paid_loss, f AS development_factor,
       c::DOUBLE * f AS ultimate_loss, c::DOUBLE * f - c::DOUBLE AS unpaid_loss
FROM developed
