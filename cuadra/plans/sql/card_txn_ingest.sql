-- Distinct transactions of known cards with a positive amount, 1..999 instalments and a known branch.
SELECT DISTINCT t.* FROM card_txn t
WHERE EXISTS (SELECT 1 FROM card c WHERE c.card_no = t.card_no)
  AND t.amount > 0 AND t.instalments BETWEEN 1 AND 999
  AND EXISTS (SELECT 1 FROM code_book b WHERE b.code_set = 'branch' AND b.code_id = t.branch_id)
