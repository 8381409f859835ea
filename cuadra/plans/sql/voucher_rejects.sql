-- Current voucher rows that break a load rule, with the first rule broken.
WITH cur AS (SELECT * FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1),
r AS (
  SELECT c.*, CASE
    WHEN c.doctor_id IS NULL THEN 'NO_DOCTOR'
    WHEN NOT EXISTS (SELECT 1 FROM doctor d WHERE d.doctor_id = c.doctor_id) THEN 'UNKNOWN_DOCTOR'
    WHEN c.patient_id IS NULL THEN 'NO_PATIENT'
    WHEN NOT EXISTS (SELECT 1 FROM patient p WHERE p.patient_id = c.patient_id) THEN 'UNKNOWN_PATIENT'
    WHEN c.cost IS NULL THEN 'NO_COST'
    WHEN c.cost < 0 THEN 'NEGATIVE_COST'
    WHEN c.visit_time IS NULL OR NOT regexp_full_match(trim(c.visit_time), '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN 'BAD_TIME'
  END AS reason
  FROM cur c
)
SELECT voucher_id, reason, doctor_id, patient_id, visit_time, cost, recorded_at FROM r WHERE reason IS NOT NULL
