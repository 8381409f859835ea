-- Current voucher rows that pass every load rule, visit time as HH:MM.
WITH cur AS (SELECT * FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1)
SELECT voucher_id, doctor_id, patient_id, voucher_date,
       lpad(split_part(trim(visit_time), ':', 1), 2, '0') || ':' || split_part(trim(visit_time), ':', 2) AS visit_time, cost, recorded_at
FROM cur c
WHERE EXISTS (SELECT 1 FROM doctor d WHERE d.doctor_id = c.doctor_id)
  AND EXISTS (SELECT 1 FROM patient p WHERE p.patient_id = c.patient_id)
  AND c.cost >= 0 AND regexp_full_match(trim(c.visit_time), '([01]?[0-9]|2[0-3]):[0-5][0-9]')
