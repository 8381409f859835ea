-- Alerts: distinct large transactions at branches whose address starts with 'A', with the banded uprate.
SELECT DISTINCT t.txn_id, t.card_no, t.amount, t.txn_date,
       CAST(round(CAST(t.amount AS DECIMAL(20, 0)) * CASE WHEN t.amount BETWEEN 200000 AND 300000 THEN 1.05 WHEN t.amount BETWEEN 300001 AND 500000 THEN 1.07 ELSE 1 END) AS BIGINT) AS adjusted_amount
FROM card_txn t JOIN code_book b ON b.code_set = 'branch' AND b.code_id = t.branch_id
WHERE upper(b.name) LIKE 'A%' AND t.amount >= 200000
