-- Properties never leased and leases of unknown properties.
SELECT 'NEVER_LEASED' AS kind, p.property_id, CAST(NULL AS BIGINT) AS lease_id
FROM property p WHERE NOT EXISTS (SELECT 1 FROM lease l WHERE l.property_id = p.property_id)
UNION ALL
SELECT DISTINCT 'UNKNOWN_PROPERTY', l.property_id, l.lease_id
FROM lease l WHERE NOT EXISTS (SELECT 1 FROM property p WHERE p.property_id = l.property_id)
