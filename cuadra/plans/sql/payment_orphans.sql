-- Payments naming no voucher id or an unknown voucher.
SELECT DISTINCT payment_id, voucher_id, paid_at, amount,
       CASE WHEN voucher_id IS NULL THEN 'NO_VOUCHER_ID' ELSE 'UNKNOWN_VOUCHER' END AS reason
FROM payment p WHERE voucher_id IS NULL OR NOT EXISTS (SELECT 1 FROM voucher v WHERE v.voucher_id = p.voucher_id)
