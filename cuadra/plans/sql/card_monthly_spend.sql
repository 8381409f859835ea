-- Transactions, amount and largest amount per card and month.
SELECT card_no, CAST(date_trunc('month', txn_date) AS DATE) AS month, count(DISTINCT txn_id) AS txns, CAST(sum(amount) AS BIGINT) AS amount, max(amount) AS max_amount
FROM (SELECT DISTINCT * FROM card_txn) GROUP BY ALL
