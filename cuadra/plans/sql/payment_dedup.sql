-- One row per payment id with the normalised method.
SELECT DISTINCT payment_id, voucher_id, paid_at, amount, method, upper(trim(method)) AS method_norm FROM payment
