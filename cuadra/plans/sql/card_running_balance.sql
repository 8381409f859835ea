-- Running spend per card in (date, id) order with the transaction's rank.
WITH t AS (SELECT DISTINCT * FROM card_txn)
SELECT txn_id, card_no, txn_date, amount,
       CAST(coalesce(sum(amount) OVER (PARTITION BY card_no ORDER BY txn_date, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS running_amount,
       row_number() OVER (PARTITION BY card_no ORDER BY txn_date, txn_id) AS txn_rank
FROM t
