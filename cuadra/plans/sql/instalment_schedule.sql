-- Monthly instalments of every transaction; the last one takes the remainder.
WITH t AS (SELECT DISTINCT * FROM card_txn WHERE amount IS NOT NULL AND instalments >= 1)
SELECT txn_id, card_no, CAST(k AS INTEGER) AS k, CAST(txn_date + to_months(CAST(k AS INTEGER)) AS DATE) AS due_date,
       CAST(CASE WHEN k < instalments THEN amount // instalments ELSE amount - (amount // instalments) * (instalments - 1) END AS BIGINT) AS amount
FROM t, LATERAL (SELECT unnest(range(1, instalments + 1)) AS k) s
