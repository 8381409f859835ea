-- Daily transaction totals per branch, repeats once.
SELECT branch_id, txn_date, count(*) AS txns, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount FROM (SELECT DISTINCT * FROM card_txn) GROUP BY ALL
