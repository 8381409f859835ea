-- Doctors with no voucher in 2025.
SELECT doctor_id, check_digit, unit_id, position_id FROM doctor d
WHERE NOT EXISTS (SELECT 1 FROM voucher v WHERE v.doctor_id = d.doctor_id AND year(v.voucher_date) = 2025)
