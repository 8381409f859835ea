-- Paid amount per voucher and the payment that first brought the running sum to the cost.
WITH p AS (SELECT DISTINCT * FROM payment WHERE voucher_id IS NOT NULL),
cur AS (SELECT voucher_id, cost FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1),
r AS (
  SELECT p.voucher_id, p.paid_at, c.cost,
         sum(coalesce(p.amount, 0)) OVER (PARTITION BY p.voucher_id ORDER BY p.paid_at, p.payment_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         sum(coalesce(p.amount, 0)) OVER (PARTITION BY p.voucher_id) AS paid
  FROM p LEFT JOIN cur c ON c.voucher_id = p.voucher_id
)
SELECT voucher_id, CAST(any_value(paid) AS BIGINT) AS paid, any_value(cost) AS cost,
       min(paid_at) FILTER (WHERE cost IS NOT NULL AND running >= cost) AS fully_paid_at
FROM r GROUP BY voucher_id
