-- Patients whose voucher count last year is at or below the rounded mean count per patient group.
WITH y AS (SELECT year(current_date) - 1 AS y),
v AS (SELECT patient_id, cost FROM voucher, y WHERE year(voucher_date) = y.y),
per AS (SELECT patient_id, count(*) AS n, sum(cost) AS amt FROM v GROUP BY patient_id),
t AS (SELECT round(avg(n)) AS t FROM per),
people AS (
  SELECT p.patient_id, p.check_digit, p.birth_date, hs.name AS health_system
  FROM patient p JOIN code_book i ON i.code_set = 'insurer' AND i.code_id = p.insurer_id
                 JOIN code_book hs ON hs.code_set = 'health_system' AND hs.code = i.parent_code
)
SELECT CAST(year(current_date) AS INTEGER) AS calc_year, pe.patient_id, pe.check_digit,
       CAST(floor(((year(current_date) - year(birth_date)) * 12 + (month(current_date) - month(birth_date)) +
         CASE WHEN day(current_date) = day(birth_date) OR (day(current_date) = day(last_day(current_date)) AND day(birth_date) = day(last_day(birth_date))) THEN 0
              ELSE (day(current_date) - day(birth_date)) / 31.0 END) / 12) AS BIGINT) AS age,
       coalesce(per.n, 0) AS voucher_count, CAST(coalesce(per.amt, 0) AS BIGINT) AS total_amount, pe.health_system
FROM people pe LEFT JOIN per ON per.patient_id = pe.patient_id, t
WHERE coalesce(per.n, 0) <= t.t
