-- Instalment statistics and remaining credit per debtor and credit limit, occupations with 'INGENIERO' left out.
WITH j AS (
  SELECT d.debtor_id, d.check_digit, d.first_name, d.surname1, d.surname2, c.credit_limit, o.name AS occ, i.instalment_no, i.amount, i.due_date
  FROM debtor d JOIN card c ON c.debtor_id = d.debtor_id JOIN instalment i ON i.card_no = c.card_no
       JOIN code_book o ON o.code_set = 'occupation' AND o.code_id = d.occupation_id
  WHERE upper(o.name) NOT LIKE '%INGENIERO%'
),
g AS (
  SELECT debtor_id, check_digit, first_name, surname1, surname2, credit_limit, occ,
         count(instalment_no) AS n, round(avg(amount)) AS avg_amt, min(due_date) AS oldest, sum(amount) AS total
  FROM j GROUP BY ALL
)
SELECT trim(CASE WHEN length(CAST(abs(debtor_id) AS VARCHAR)) > 8 THEN '###########' ELSE replace(format('{:,}', debtor_id), ',', '.') END) || '-' || coalesce(check_digit, '') AS debtor_rut,
       upper(coalesce(first_name, '') || ' ' || coalesce(surname1, '') || ' ' || coalesce(surname2, '')) AS debtor_name,
       n AS instalment_count, CAST(avg_amt AS BIGINT) AS avg_instalment, strftime(oldest, '%d-%m-%Y') AS oldest_due_date,
       'SIN INFORMACION' AS phone, upper(occ) AS occupation, CAST(credit_limit - total AS BIGINT) AS available_credit
FROM g
