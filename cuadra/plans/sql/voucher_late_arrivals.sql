-- Rows arriving more than 30 days after the visit day, per month of visit.
WITH d AS (SELECT voucher_date, date_diff('microsecond', CAST(voucher_date AS TIMESTAMP), recorded_at) / 1e6 AS delay FROM voucher)
SELECT CAST(date_trunc('month', voucher_date) AS DATE) AS month, count(*) AS rows, count(*) FILTER (WHERE delay > 30 * 86400) AS late_rows,
       count(*) FILTER (WHERE delay > 30 * 86400) / count(*) AS late_share, max(delay) / 86400.0 AS max_delay_days
FROM d GROUP BY ALL
