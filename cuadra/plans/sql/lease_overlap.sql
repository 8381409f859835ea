-- Pairs of distinct leases of one property whose [start, end) periods share a day.
WITH l AS (
  SELECT DISTINCT lease_id, property_id, start_date, end_date FROM lease
  WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date > start_date)
)
SELECT a.property_id, a.lease_id AS lease_a, b.lease_id AS lease_b,
       greatest(a.start_date, b.start_date) AS overlap_start,
       CASE WHEN a.end_date IS NULL THEN b.end_date WHEN b.end_date IS NULL THEN a.end_date ELSE least(a.end_date, b.end_date) END AS overlap_end,
       CAST(date_diff('day', greatest(a.start_date, b.start_date),
            CASE WHEN a.end_date IS NULL THEN b.end_date WHEN b.end_date IS NULL THEN a.end_date ELSE least(a.end_date, b.end_date) END) AS BIGINT) AS overlap_days
FROM l a JOIN l b ON a.property_id = b.property_id AND a.lease_id < b.lease_id
WHERE (b.end_date IS NULL OR a.start_date < b.end_date) AND (a.end_date IS NULL OR b.start_date < a.end_date)
