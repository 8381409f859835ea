-- Every voucher row numbered 1..N in (date, time, id, recorded_at) order.
SELECT row_number() OVER (ORDER BY voucher_date, visit_time NULLS LAST, voucher_id, recorded_at) AS seq, *
FROM voucher
