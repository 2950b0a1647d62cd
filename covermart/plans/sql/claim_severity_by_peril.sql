WITH c AS (
  SELECT c.locator AS claim_locator,
    (SELECT CAST(strftime(DATE '1970-01-01' + CAST(floor((x.incident_timestamp - 25200000) / 86400000.0) AS INTEGER), '%Y') AS INTEGER)
     FROM unnest(c.versions) AS u(x) ORDER BY x.id DESC LIMIT 1) AS ay
  FROM claim c WHERE len(c.versions) > 0),
per AS (SELECT u.x.locator AS peril_locator, u.x.name AS peril_name FROM exposure e, unnest(e.perils) AS u(x))
SELECT per.peril_name, c.ay AS accident_year, count(DISTINCT c.claim_locator) AS claim_count,
       sum(cp.amount) AS net_paid, CAST(sum(cp.amount) AS DOUBLE) / count(DISTINCT c.claim_locator) AS severity
FROM claim_payable cp JOIN sub_claim sc ON sc.locator = cp.sub_claim_locator
JOIN c ON c.claim_locator = sc.claim_locator JOIN per ON per.peril_locator = sc.peril_locator
GROUP BY per.peril_name, c.ay
