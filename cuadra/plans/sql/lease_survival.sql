-- Product-limit share of leases lasting each number of 365-day years, per property type, as of 2026-06-30.
WITH l AS (
  SELECT any_value(p.type_code) AS type_code, any_value(coalesce(l.end_date <= DATE '2026-06-30', false)) AS ended,
         date_diff('day', any_value(l.start_date), least(coalesce(any_value(l.end_date), DATE '2026-06-30'), DATE '2026-06-30')) AS length
  FROM lease l LEFT JOIN property p ON p.property_id = l.property_id
  WHERE l.start_date <= DATE '2026-06-30' AND (l.end_date IS NULL OR l.end_date >= l.start_date) GROUP BY l.lease_id
),
t AS (SELECT DISTINCT type_code, length FROM l WHERE ended),
f AS (SELECT t.type_code, t.length, count(*) FILTER (WHERE l.ended AND l.length = t.length) / count(*) AS share
      FROM t JOIN l ON l.type_code IS NOT DISTINCT FROM t.type_code AND l.length >= t.length GROUP BY ALL),
y AS (SELECT l.type_code, k.year, count(*) AS at_risk FROM l JOIN (SELECT unnest(range(1, 200)) AS year) k ON l.length >= 365 * k.year GROUP BY ALL)
SELECT y.type_code, CAST(y.year AS INTEGER) AS year, y.at_risk, coalesce(product(1 - f.share), 1) AS survival
FROM y LEFT JOIN f ON f.type_code IS NOT DISTINCT FROM y.type_code AND f.length <= 365 * y.year GROUP BY ALL
