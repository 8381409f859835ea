-- Top three doctors by yearly revenue within each unit, ties sharing a rank.
WITH cur AS (SELECT * FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1),
r AS (
  SELECT d.unit_id, CAST(year(c.voucher_date) AS INTEGER) AS year, c.doctor_id, CAST(sum(c.cost) AS BIGINT) AS revenue
  FROM cur c JOIN doctor d ON d.doctor_id = c.doctor_id
  WHERE d.unit_id IS NOT NULL AND c.cost IS NOT NULL GROUP BY ALL
)
SELECT unit_id, year, doctor_id, revenue, CAST(rank() OVER (PARTITION BY unit_id, year ORDER BY revenue DESC) AS INTEGER) AS rank
FROM r QUALIFY rank <= 3
