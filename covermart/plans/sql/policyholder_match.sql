WITH RECURSIVE detail AS (
  SELECT locator, nullif(birth_date, '') AS born, nullif(lower(trim(first_name, ' ')), '') AS given, nullif(lower(trim(last_name, ' ')), '') AS family,
         nullif(lower(trim(email, ' ')), '') AS email, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone
  FROM policyholder),
link AS (
  SELECT a.locator AS a, b.locator AS b FROM detail a JOIN detail b
  ON a.born = b.born AND ((a.given = b.given AND a.family = b.family) OR a.email = b.email OR a.phone = b.phone)),
reach AS (
  SELECT locator AS a, locator AS b FROM policyholder
  UNION SELECT reach.a, link.b FROM reach JOIN link ON link.a = reach.b),
held AS (SELECT policyholder_locator, count(*) AS n FROM policy GROUP BY ALL)
SELECT a AS policyholder_locator, min(b) AS person_locator, count(*) AS record_count, coalesce(sum(n), 0)::BIGINT AS policy_count
FROM reach LEFT JOIN held ON held.policyholder_locator = b GROUP BY a
