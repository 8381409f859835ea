-- Billed instalments with a readable due date, an amount and a known transaction.
WITH i AS (SELECT DISTINCT txn_id, instalment_no, amount, trim(due_on, ' ') AS due FROM txn_instalment),
d AS (SELECT *, CASE WHEN regexp_full_match(due, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND NOT due LIKE '%-0000' THEN try_strptime(due, '%d-%m-%Y')::date END AS due_date FROM i)
SELECT txn_id, instalment_no, amount, due_date FROM d
WHERE due_date IS NOT NULL AND amount IS NOT NULL AND txn_id IN (SELECT txn_id FROM card_txn)
