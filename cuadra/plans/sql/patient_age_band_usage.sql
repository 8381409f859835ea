-- Vouchers, patients and spend per age band and health system in 2025.
WITH cur AS (SELECT * FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1),
j AS (
  SELECT c.patient_id, c.cost, p.birth_date, hs.code AS system_code,
         trunc(((year(c.voucher_date) - year(p.birth_date)) * 12 + (month(c.voucher_date) - month(p.birth_date)) +
           CASE WHEN day(c.voucher_date) = day(p.birth_date) OR (day(c.voucher_date) = day(last_day(c.voucher_date)) AND day(p.birth_date) = day(last_day(p.birth_date))) THEN 0
                ELSE (day(c.voucher_date) - day(p.birth_date)) / 31.0 END) / 12) AS age
  FROM cur c JOIN patient p ON p.patient_id = c.patient_id
       LEFT JOIN code_book i ON i.code_set = 'insurer' AND i.code_id = p.insurer_id
       LEFT JOIN code_book hs ON hs.code_set = 'health_system' AND hs.code = i.parent_code
  WHERE year(c.voucher_date) = 2025
)
SELECT CASE WHEN birth_date IS NULL THEN 'UNKNOWN' WHEN age < 18 THEN '0-17' WHEN age BETWEEN 18 AND 39 THEN '18-39'
            WHEN age BETWEEN 40 AND 64 THEN '40-64' ELSE '65+' END AS band,
       system_code, count(*) AS vouchers, count(DISTINCT patient_id) AS patients, CAST(sum(cost) AS BIGINT) AS spend
FROM j GROUP BY ALL
