-- Distinct lease rows that start, do not end before the start and name a known property; conflicting ids dropped whole.
WITH l AS (SELECT DISTINCT * FROM lease),
ok_ids AS (SELECT lease_id FROM l GROUP BY lease_id HAVING count(*) = 1)
SELECT l.lease_id, l.property_id, l.tenant_id, l.start_date, l.end_date, l.end_date IS NULL AS is_open
FROM l JOIN ok_ids USING (lease_id)
WHERE l.start_date IS NOT NULL AND NOT coalesce(l.end_date < l.start_date, false)
  AND EXISTS (SELECT 1 FROM property p WHERE p.property_id = l.property_id)
