-- Distinct card transactions rejected by the load, with the first rule broken.
WITH t AS (SELECT DISTINCT * FROM card_txn),
r AS (
  SELECT t.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM card c WHERE c.card_no = t.card_no) THEN 'UNKNOWN_CARD'
    WHEN t.amount IS NULL OR t.amount <= 0 THEN 'BAD_AMOUNT'
    WHEN NOT coalesce(t.instalments BETWEEN 1 AND 999, false) THEN 'BAD_INSTALMENTS'
    WHEN t.branch_id IS NULL OR NOT EXISTS (SELECT 1 FROM code_book b WHERE b.code_set = 'branch' AND b.code_id = t.branch_id) THEN 'BAD_BRANCH'
  END AS reason
  FROM t
)
SELECT txn_id, card_no, instalments, amount, txn_date, branch_id, reason FROM r WHERE reason IS NOT NULL
