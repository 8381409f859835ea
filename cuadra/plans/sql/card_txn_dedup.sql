-- One row per transaction id with its number of copies.
SELECT txn_id, card_no, instalments, amount, txn_date, branch_id, count(*) AS copies FROM card_txn GROUP BY ALL
