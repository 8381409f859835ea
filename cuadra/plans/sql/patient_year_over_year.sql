-- Vouchers and spend per patient in 2025 against 2024.
WITH cur AS (SELECT * FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1)
SELECT patient_id, count(*) FILTER (WHERE year(voucher_date) = 2025) AS count_now, count(*) FILTER (WHERE year(voucher_date) = 2024) AS count_prev,
       CAST(coalesce(sum(cost) FILTER (WHERE year(voucher_date) = 2025), 0) AS BIGINT) AS spend_now,
       CAST(coalesce(sum(cost) FILTER (WHERE year(voucher_date) = 2024), 0) AS BIGINT) AS spend_prev,
       count(*) FILTER (WHERE year(voucher_date) = 2025) - count(*) FILTER (WHERE year(voucher_date) = 2024) AS change
FROM cur WHERE patient_id IS NOT NULL AND year(voucher_date) IN (2024, 2025) GROUP BY patient_id
