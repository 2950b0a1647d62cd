WITH c AS (
  SELECT c.locator AS claim_locator,
    (SELECT CAST(strftime(DATE '1970-01-01' + CAST(floor((x.incident_timestamp - 25200000) / 86400000.0) AS INTEGER), '%Y') AS INTEGER) FROM unnest(c.versions) AS u(x) ORDER BY x.id DESC LIMIT 1) AS ay
  FROM claim c WHERE len(c.versions) > 0)
SELECT c.ay AS accident_year, CAST(CAST(strftime(DATE '1970-01-01' + CAST(floor((cp.created_timestamp - 25200000) / 86400000.0) AS INTEGER), '%Y') AS INTEGER) - c.ay AS INTEGER) AS development_year,
       sum(cp.amount) AS net_paid, count(DISTINCT c.claim_locator) AS claim_count
FROM claim_payable cp JOIN sub_claim sc ON sc.locator = cp.sub_claim_locator JOIN c ON c.claim_locator = sc.claim_locator
GROUP BY ALL
