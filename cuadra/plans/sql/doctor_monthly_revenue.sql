-- Vouchers, revenue and distinct patients per doctor and month on current rows.
WITH cur AS (SELECT * FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1)
SELECT doctor_id, CAST(date_trunc('month', voucher_date) AS DATE) AS month, count(*) AS vouchers,
       CAST(sum(cost) AS BIGINT) AS revenue, count(DISTINCT patient_id) AS patients
FROM cur WHERE doctor_id IS NOT NULL GROUP BY ALL
