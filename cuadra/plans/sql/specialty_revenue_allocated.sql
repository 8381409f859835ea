-- Revenue per specialty and year, each voucher split evenly over its doctor's distinct specialties.
WITH cur AS (SELECT * FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1),
pairs AS (
  SELECT DISTINCT ds.doctor_id, ds.specialty_id FROM doctor_specialty ds JOIN code_book s ON s.code_set = 'specialty' AND s.code_id = ds.specialty_id
),
k AS (SELECT doctor_id, count(*) AS k FROM pairs GROUP BY doctor_id),
j AS (
  SELECT c.cost, year(c.voucher_date) AS year, p.specialty_id, coalesce(k.k, 1) AS k
  FROM cur c LEFT JOIN pairs p ON p.doctor_id = c.doctor_id LEFT JOIN k ON k.doctor_id = c.doctor_id
  WHERE c.cost IS NOT NULL
)
SELECT specialty_id, CAST(year AS INTEGER) AS year, CAST(sum(CAST(cost AS DOUBLE) / k) AS DOUBLE) AS revenue, count(*) AS vouchers
FROM j GROUP BY ALL
