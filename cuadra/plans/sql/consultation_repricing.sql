-- Late-day consultations of 2025 for systems I and F, repriced by cost band.
WITH j AS (
  SELECT p.patient_id, p.check_digit, p.first_name, p.surname1, p.surname2, i.name AS insurer, v.cost, v.visit_time, v.voucher_date,
         CAST(round(CAST(v.cost AS DECIMAL(20, 0)) * CASE WHEN v.cost BETWEEN 15000 AND 25000 THEN 1.15 WHEN v.cost > 25000 THEN 1.20 ELSE 1 END) AS BIGINT) AS adj
  FROM patient p JOIN voucher v ON v.patient_id = p.patient_id
       JOIN code_book i ON i.code_set = 'insurer' AND i.code_id = p.insurer_id
       JOIN code_book hs ON hs.code_set = 'health_system' AND hs.code = i.parent_code
  WHERE v.visit_time > '17:15' AND year(v.voucher_date) = 2025 AND hs.code IN ('I', 'F')
)
SELECT CASE WHEN length(CAST(abs(patient_id) AS VARCHAR)) > 8 THEN '###########'
            ELSE lpad(replace(format('{:,}', patient_id), ',', '.'), 11, ' ') END || '-' || coalesce(check_digit, '') AS patient_rut,
       coalesce(first_name, '') || ' ' || coalesce(surname1, '') || ' ' || coalesce(surname2, '') AS patient_name,
       insurer AS health_system,
       '$' || coalesce(CASE WHEN length(CAST(abs(cost) AS VARCHAR)) > 8 THEN '###########'
            ELSE lpad(CASE WHEN cost < 0 THEN '-' ELSE '' END || replace(format('{:,}', abs(cost)), ',', '.'), 11, ' ') END, '') AS cost,
       visit_time, strftime(voucher_date, '%m-%Y') AS visit_month,
       '$' || coalesce(CASE WHEN length(CAST(abs(adj) AS VARCHAR)) > 8 THEN '###########'
            ELSE lpad(CASE WHEN adj < 0 THEN '-' ELSE '' END || replace(format('{:,}', abs(adj)), ',', '.'), 11, ' ') END, '') AS adjusted_cost
FROM j
