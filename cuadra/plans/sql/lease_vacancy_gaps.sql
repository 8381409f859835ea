-- Gaps between the merged occupied spans of each property (open leases run forever).
WITH l AS (
  SELECT DISTINCT lease_id, property_id, start_date, coalesce(end_date, DATE '9999-12-31') AS e
  FROM lease WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date > start_date)
),
r AS (
  SELECT property_id, start_date,
         max(e) OVER (PARTITION BY property_id ORDER BY start_date, e, lease_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM l
)
SELECT property_id, reach AS gap_start, start_date AS gap_end, CAST(date_diff('day', reach, start_date) AS BIGINT) AS gap_days
FROM r WHERE reach IS NOT NULL AND start_date > reach
