-- First and last visit, visits, visit days, spend and mean gap between visit days per patient.
WITH cur AS (SELECT * FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1),
days AS (SELECT DISTINCT patient_id, voucher_date FROM cur WHERE patient_id IS NOT NULL),
gaps AS (
  SELECT patient_id, avg(gap) AS mean_gap FROM (
    SELECT patient_id, date_diff('day', lag(voucher_date) OVER (PARTITION BY patient_id ORDER BY voucher_date), voucher_date) AS gap FROM days
  ) WHERE gap IS NOT NULL GROUP BY patient_id
)
SELECT c.patient_id, min(voucher_date) AS first_visit, max(voucher_date) AS last_visit, count(*) AS visits,
       count(DISTINCT voucher_date) AS visit_days, CAST(coalesce(sum(cost), 0) AS BIGINT) AS spend, any_value(g.mean_gap) AS mean_gap_days
FROM cur c LEFT JOIN gaps g ON g.patient_id = c.patient_id
WHERE c.patient_id IS NOT NULL GROUP BY c.patient_id
