-- The version of its voucher that was in force when each payment was made.
WITH p AS (SELECT payment_id, any_value(voucher_id) AS voucher_id, any_value(paid_at) AS paid_at, any_value(amount) AS amount FROM payment GROUP BY payment_id),
d AS (SELECT DISTINCT voucher_id, recorded_at, cost FROM voucher),
v AS (SELECT voucher_id, recorded_at, cost, lead(recorded_at) OVER (PARTITION BY voucher_id ORDER BY recorded_at) AS next_at FROM d)
SELECT p.payment_id, p.voucher_id, p.paid_at, p.amount, f.recorded_at AS version_at, f.cost AS cost_then, l.cost AS cost_now,
       CASE WHEN l.voucher_id IS NULL THEN 'NO_VOUCHER' WHEN f.voucher_id IS NULL THEN 'NOT_RECORDED'
            WHEN f.next_at IS NULL THEN 'CURRENT' ELSE 'REPLACED' END AS status
FROM p LEFT JOIN v l ON l.voucher_id = p.voucher_id AND l.next_at IS NULL
     LEFT JOIN v f ON f.voucher_id = p.voucher_id AND f.recorded_at <= p.paid_at AND (f.next_at IS NULL OR p.paid_at < f.next_at)
