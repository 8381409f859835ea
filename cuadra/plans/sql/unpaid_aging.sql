-- Unpaid current vouchers per unit in age buckets as of 2026-06-30.
WITH cur AS (SELECT * FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1),
u AS (
  SELECT c.*, d.unit_id, date_diff('day', c.voucher_date, DATE '2026-06-30') AS age
  FROM cur c JOIN doctor d ON d.doctor_id = c.doctor_id JOIN code_book b ON b.code_set = 'unit' AND b.code_id = d.unit_id
  WHERE c.voucher_date <= DATE '2026-06-30'
    AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.voucher_id = c.voucher_id AND p.paid_at <= TIMESTAMP '2026-06-30 00:00:00')
)
SELECT unit_id, CASE WHEN age BETWEEN 0 AND 30 THEN '0-30' WHEN age BETWEEN 31 AND 90 THEN '31-90' WHEN age BETWEEN 91 AND 365 THEN '91-365' ELSE '>365' END AS bucket,
       count(*) AS vouchers, CAST(coalesce(sum(cost), 0) AS BIGINT) AS amount
FROM u GROUP BY ALL
