-- On-time rows (recorded within a day plus 30 days of the visit day) per doctor and day, repeats once.
WITH v AS (SELECT DISTINCT * FROM voucher WHERE recorded_at <= CAST(voucher_date AS TIMESTAMP) + INTERVAL 31 DAY)
SELECT doctor_id, voucher_date, count(*) AS rows, CAST(coalesce(sum(cost), 0) AS BIGINT) AS revenue FROM v GROUP BY ALL
