-- Cost against paid amount per voucher, classified.
WITH cur AS (SELECT * FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1),
p AS (SELECT DISTINCT * FROM payment WHERE voucher_id IS NOT NULL),
per AS (SELECT voucher_id, sum(amount) AS paid, count(*) AS n, max(paid_at) AS last_paid_at FROM p GROUP BY voucher_id)
SELECT c.voucher_id, c.cost, CAST(coalesce(per.paid, 0) AS BIGINT) AS paid, coalesce(per.n, 0) AS payments, per.last_paid_at,
       CASE WHEN coalesce(per.n, 0) = 0 THEN 'UNPAID' WHEN c.cost IS NULL THEN 'NO_COST' WHEN coalesce(per.paid, 0) = c.cost THEN 'PAID'
            WHEN coalesce(per.paid, 0) < c.cost THEN 'PARTIAL' ELSE 'OVERPAID' END AS status
FROM cur c LEFT JOIN per ON per.voucher_id = c.voucher_id
