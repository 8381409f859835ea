-- Distinct lease rows rejected by the load, with the first rule broken.
WITH l AS (SELECT DISTINCT * FROM lease),
v AS (SELECT lease_id, count(*) AS versions FROM l GROUP BY lease_id),
r AS (
  SELECT l.*, CASE
    WHEN v.versions > 1 THEN 'CONFLICTING_ROWS'
    WHEN l.start_date IS NULL THEN 'NO_START'
    WHEN l.end_date < l.start_date THEN 'END_BEFORE_START'
    WHEN NOT EXISTS (SELECT 1 FROM property p WHERE p.property_id = l.property_id) THEN 'UNKNOWN_PROPERTY'
  END AS reason
  FROM l JOIN v USING (lease_id)
)
SELECT lease_id, property_id, tenant_id, start_date, end_date, reason FROM r WHERE reason IS NOT NULL
