-- Leases, properties, first start, last end, open leases and days let per tenant.
WITH l AS (SELECT DISTINCT * FROM lease)
SELECT tenant_id, count(DISTINCT lease_id) AS leases, count(DISTINCT property_id) AS properties,
       min(start_date) AS first_start, max(end_date) AS last_end,
       count(DISTINCT CASE WHEN end_date IS NULL THEN lease_id END) AS open_leases,
       CAST(coalesce(sum(CASE WHEN end_date > start_date THEN date_diff('day', start_date, end_date) END), 0) AS BIGINT) AS total_days
FROM l GROUP BY tenant_id
