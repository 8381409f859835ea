-- Row counts of the four clinic products rebuilt by the nightly refresh (as of today).
WITH y AS (SELECT year(current_date) - 1 AS y),
rev AS (
  SELECT count(DISTINCT d.doctor_id) AS n
  FROM voucher v JOIN doctor d ON d.doctor_id = v.doctor_id JOIN code_book u ON u.code_set = 'unit' AND u.code_id = d.unit_id, y
  WHERE year(v.voucher_date) = y.y AND d.position_id IS NOT NULL AND d.position_id NOT IN (100, 500, 600)
),
per AS (SELECT v.patient_id, count(*) AS n FROM voucher v, y WHERE year(v.voucher_date) = y.y GROUP BY v.patient_id),
t AS (SELECT round(avg(n)) AS t FROM per),
budget AS (
  SELECT count(*) AS n
  FROM patient p JOIN code_book i ON i.code_set = 'insurer' AND i.code_id = p.insurer_id
       JOIN code_book hs ON hs.code_set = 'health_system' AND hs.code = i.parent_code
       LEFT JOIN per ON per.patient_id = p.patient_id, t
  WHERE coalesce(per.n, 0) <= t.t
),
raise AS (
  SELECT count(*) AS n FROM doctor d JOIN code_book p ON p.code_set = 'position' AND p.code_id = d.position_id
  WHERE lower(p.name) LIKE '%atención%'
),
reprice AS (
  SELECT count(*) AS n
  FROM patient p JOIN voucher v ON v.patient_id = p.patient_id
       JOIN code_book i ON i.code_set = 'insurer' AND i.code_id = p.insurer_id
       JOIN code_book hs ON hs.code_set = 'health_system' AND hs.code = i.parent_code
  WHERE v.visit_time > '17:15' AND year(v.voucher_date) = 2025 AND hs.code IN ('I', 'F')
)
SELECT 'doctor_revenue' AS name, 'table' AS kind, n AS rows FROM rev
UNION ALL SELECT 'patient_budget', 'table', n FROM budget
UNION ALL SELECT 'doctor_raise', 'view', n FROM raise
UNION ALL SELECT 'consultation_repricing', 'view', n FROM reprice
