-- Distinct let days per property and year up to the current year, open leases closed today.
WITH l AS (
  SELECT DISTINCT l.lease_id, l.property_id, l.start_date, coalesce(l.end_date, current_date) AS e
  FROM lease l JOIN property p ON p.property_id = l.property_id
  WHERE l.start_date IS NOT NULL
),
days AS (
  SELECT DISTINCT property_id, CAST(d AS DATE) AS d
  FROM l, LATERAL (SELECT unnest(generate_series(l.start_date, l.e - 1, INTERVAL 1 DAY)) AS d) s
  WHERE l.e > l.start_date
)
SELECT property_id, CAST(year(d) AS INTEGER) AS year, count(*) AS let_days,
       count(*) / CAST(date_diff('day', make_date(CAST(year(d) AS BIGINT), 1, 1), make_date(CAST(year(d) AS BIGINT) + 1, 1, 1)) AS DOUBLE) AS occupancy
FROM days WHERE year(d) <= year(current_date)
GROUP BY property_id, year(d)
