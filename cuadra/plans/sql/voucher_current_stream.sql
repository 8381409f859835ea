-- The latest row of every voucher over the whole feed.
SELECT voucher_id, doctor_id, patient_id, voucher_date, visit_time, cost, recorded_at
FROM (SELECT DISTINCT * FROM voucher)
QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1
