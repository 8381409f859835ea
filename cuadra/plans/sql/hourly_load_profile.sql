-- Consultation load by ISO weekday and hour of the text visit time.
WITH cur AS (SELECT * FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1),
h AS (
  SELECT CAST(isodow(voucher_date) AS INTEGER) AS weekday,
         CASE WHEN regexp_full_match(trim(visit_time), '[0-9]{1,2}:[0-9]{2}') AND CAST(split_part(trim(visit_time), ':', 1) AS INTEGER) <= 23
              THEN CAST(split_part(trim(visit_time), ':', 1) AS INTEGER) END AS hour
  FROM cur
)
SELECT weekday, hour, count(*) AS vouchers, count(*) / (SELECT count(*) FROM cur) AS share FROM h GROUP BY ALL
