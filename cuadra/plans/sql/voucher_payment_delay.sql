-- Days from the visit to the first payment of each current voucher, per month of visit.
WITH cur AS (SELECT * FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1),
p AS (SELECT voucher_id, min(paid_at) AS first_paid FROM payment WHERE voucher_id IS NOT NULL GROUP BY voucher_id),
d AS (SELECT c.voucher_date, p.first_paid, date_diff('second', CAST(c.voucher_date AS TIMESTAMP), p.first_paid) / 86400.0 AS delay FROM cur c LEFT JOIN p USING (voucher_id))
SELECT CAST(date_trunc('month', voucher_date) AS DATE) AS month, count(*) AS vouchers, count(first_paid) AS paid, avg(delay) AS mean_delay_days, max(delay) AS max_delay_days
FROM d GROUP BY ALL
