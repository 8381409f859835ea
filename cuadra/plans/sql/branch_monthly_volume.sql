-- Transaction volume per branch and month with the banded uprate total.
WITH t AS (SELECT DISTINCT * FROM card_txn)
SELECT t.branch_id, any_value(b.name) AS branch, CAST(date_trunc('month', t.txn_date) AS DATE) AS month, count(*) AS txns,
       CAST(coalesce(sum(t.amount), 0) AS BIGINT) AS amount,
       CAST(coalesce(sum(round(CAST(t.amount AS DECIMAL(20, 0)) * CASE WHEN t.amount BETWEEN 200000 AND 300000 THEN 1.05 WHEN t.amount BETWEEN 300001 AND 500000 THEN 1.07 ELSE 1 END)), 0) AS BIGINT) AS adjusted
FROM t LEFT JOIN code_book b ON b.code_set = 'branch' AND b.code_id = t.branch_id
GROUP BY t.branch_id, date_trunc('month', t.txn_date)
