-- Vouchers with two or more distinct rows: first and latest version and the columns that changed.
WITH v AS (SELECT DISTINCT * FROM voucher),
r AS (
  SELECT *, row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at, doctor_id, patient_id, voucher_date, visit_time, cost) AS rf,
            row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC, doctor_id DESC, patient_id DESC, voucher_date DESC, visit_time DESC, cost DESC) AS rl,
            count(*) OVER (PARTITION BY voucher_id) AS versions
  FROM v
),
f AS (SELECT * FROM r WHERE rf = 1 AND versions >= 2),
l AS (SELECT * FROM r WHERE rl = 1 AND versions >= 2)
SELECT f.voucher_id, f.versions, f.recorded_at AS first_recorded, l.recorded_at AS last_recorded, f.cost AS first_cost, l.cost AS last_cost,
       list_filter([CASE WHEN f.cost IS DISTINCT FROM l.cost THEN 'cost' END,
                    CASE WHEN f.doctor_id IS DISTINCT FROM l.doctor_id THEN 'doctor_id' END,
                    CASE WHEN f.patient_id IS DISTINCT FROM l.patient_id THEN 'patient_id' END,
                    CASE WHEN f.visit_time IS DISTINCT FROM l.visit_time THEN 'visit_time' END,
                    CASE WHEN f.voucher_date IS DISTINCT FROM l.voucher_date THEN 'voucher_date' END], lambda x: x IS NOT NULL) AS changed
FROM f JOIN l ON l.voucher_id = f.voucher_id
