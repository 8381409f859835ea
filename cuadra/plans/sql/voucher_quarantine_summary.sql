-- Rejected current voucher rows per reason and month, with the month's share.
WITH cur AS (SELECT * FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1),
r AS (
  SELECT CAST(date_trunc('month', c.voucher_date) AS DATE) AS month, CASE
    WHEN c.doctor_id IS NULL THEN 'NO_DOCTOR'
    WHEN NOT EXISTS (SELECT 1 FROM doctor d WHERE d.doctor_id = c.doctor_id) THEN 'UNKNOWN_DOCTOR'
    WHEN c.patient_id IS NULL THEN 'NO_PATIENT'
    WHEN NOT EXISTS (SELECT 1 FROM patient p WHERE p.patient_id = c.patient_id) THEN 'UNKNOWN_PATIENT'
    WHEN c.cost IS NULL THEN 'NO_COST'
    WHEN c.cost < 0 THEN 'NEGATIVE_COST'
    WHEN c.visit_time IS NULL OR NOT regexp_full_match(trim(c.visit_time), '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN 'BAD_TIME'
  END AS reason
  FROM cur c
),
m AS (SELECT month, count(*) AS month_vouchers FROM r GROUP BY month)
SELECT r.reason, r.month, count(*) AS rejected, any_value(m.month_vouchers) AS month_vouchers, count(*) / any_value(m.month_vouchers) AS share
FROM r JOIN m USING (month) WHERE r.reason IS NOT NULL GROUP BY r.reason, r.month
