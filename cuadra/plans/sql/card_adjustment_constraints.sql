-- Violations of each rule of the typed card analysis table among the rows to load.
WITH j AS (
  SELECT t.card_no, t.instalments, t.amount,
         CAST(round(CAST(t.amount AS DECIMAL(20, 0)) * CASE WHEN t.amount BETWEEN 200000 AND 300000 THEN 1.05 WHEN t.amount BETWEEN 300001 AND 500000 THEN 1.07 ELSE 1 END) AS BIGINT) AS adjusted_amount,
         b.name AS address
  FROM card_txn t JOIN code_book b ON b.code_set = 'branch' AND b.code_id = t.branch_id
  WHERE upper(b.name) LIKE 'A%' AND t.amount >= 200000
)
SELECT 'analysis_id_unique' AS rule, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'card_no_not_null', count(*) FILTER (WHERE card_no IS NULL) FROM j
UNION ALL SELECT 'card_no_digits', count(*) FILTER (WHERE length(CAST(abs(card_no) AS VARCHAR)) > 15) FROM j
UNION ALL SELECT 'instalments_digits', count(*) FILTER (WHERE length(CAST(abs(instalments) AS VARCHAR)) > 3) FROM j
UNION ALL SELECT 'amount_digits', count(*) FILTER (WHERE length(CAST(abs(amount) AS VARCHAR)) > 12 OR length(CAST(abs(adjusted_amount) AS VARCHAR)) > 12) FROM j
UNION ALL SELECT 'address_length', count(*) FILTER (WHERE length(address) > 200) FROM j
