-- Distinct voucher ids no payment names, with their latest row.
SELECT voucher_id, doctor_id, patient_id, voucher_date, cost
FROM voucher v
WHERE voucher_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.voucher_id = v.voucher_id)
QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1
