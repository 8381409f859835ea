-- Last calendar year's voucher revenue per doctor outside positions 100, 500, 600.
WITH v AS (SELECT doctor_id, cost FROM voucher WHERE year(voucher_date) = year(current_date) - 1),
g AS (
  SELECT d.doctor_id, d.check_digit, d.first_name, d.surname1, d.surname2, u.name AS unit, sum(v.cost) AS total
  FROM v JOIN doctor d ON d.doctor_id = v.doctor_id
         JOIN code_book u ON u.code_set = 'unit' AND u.code_id = d.unit_id
  WHERE d.position_id IS NOT NULL AND d.position_id NOT IN (100, 500, 600)
  GROUP BY ALL
)
SELECT CASE WHEN length(CAST(abs(doctor_id) AS VARCHAR)) > 8 THEN '###########'
            ELSE ' ' || substr(lpad(CAST(doctor_id AS VARCHAR), 8, '0'), 1, 2) || '.' || substr(lpad(CAST(doctor_id AS VARCHAR), 8, '0'), 3, 3) || '.' || substr(lpad(CAST(doctor_id AS VARCHAR), 8, '0'), 6, 3) END
       || '-' || coalesce(check_digit, '') AS doctor_rut,
       upper(coalesce(first_name, '') || ' ' || coalesce(surname1, '') || ' ' || coalesce(surname2, '')) AS doctor_name,
       CASE WHEN total IS NULL THEN NULL WHEN length(CAST(abs(total) AS VARCHAR)) > 8 THEN '############'
            ELSE lpad(CASE WHEN total < 0 THEN '-' ELSE '' END || '$' || replace(format('{:,}', abs(total)), ',', '.'), 12, ' ') END AS total_revenue,
       array_to_string(list_transform(regexp_extract_all(unit, '([\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+)'), lambda x: upper(x[1]) || lower(x[2:])), '') AS unit_name
FROM g
