-- Card transactions against the instalments billed for them, copies counted once.
WITH t AS (SELECT DISTINCT txn_id, card_no, instalments, amount FROM card_txn),
b AS (SELECT txn_id, count(*) AS n, coalesce(sum(amount), 0) AS billed FROM (SELECT DISTINCT txn_id, instalment_no, amount FROM txn_instalment) GROUP BY txn_id)
SELECT coalesce(t.txn_id, b.txn_id) AS txn_id, card_no, instalments, amount, coalesce(n, 0) AS billed_instalments, coalesce(billed, 0) AS billed_amount,
       coalesce(billed, 0) - amount AS difference,
       CASE WHEN t.txn_id IS NULL THEN 'UNKNOWN_TXN' WHEN b.txn_id IS NULL THEN 'NOT_BILLED' WHEN amount IS NULL THEN 'NO_AMOUNT'
            WHEN billed = amount THEN 'MATCH' WHEN billed < amount THEN 'UNDER' ELSE 'OVER' END AS status
FROM t FULL JOIN b ON t.txn_id = b.txn_id
