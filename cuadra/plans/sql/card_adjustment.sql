-- Large transactions at branches whose address starts with 'A', numbered and uprated by band.
WITH j AS (
  SELECT t.card_no, t.instalments, t.amount, t.txn_date,
         array_to_string(list_transform(regexp_extract_all(b.name, '([\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+)'), lambda x: upper(x[1]) || lower(x[2:])), '') AS address,
         CAST(round(CAST(t.amount AS DECIMAL(20, 0)) * CASE WHEN t.amount BETWEEN 200000 AND 300000 THEN 1.05 WHEN t.amount BETWEEN 300001 AND 500000 THEN 1.07 ELSE 1 END) AS BIGINT) AS adjusted_amount
  FROM card_txn t JOIN code_book b ON b.code_set = 'branch' AND b.code_id = t.branch_id
  WHERE upper(b.name) LIKE 'A%' AND t.amount >= 200000
)
SELECT CAST(row_number() OVER (ORDER BY card_no, txn_date, amount, instalments, address) AS BIGINT) AS analysis_id,
       CAST(card_no AS DECIMAL(15, 0)) AS card_no, CAST(instalments AS DECIMAL(3, 0)) AS instalments, CAST(amount AS DECIMAL(12, 0)) AS amount,
       txn_date, address, CAST(adjusted_amount AS DECIMAL(12, 0)) AS adjusted_amount
FROM j
