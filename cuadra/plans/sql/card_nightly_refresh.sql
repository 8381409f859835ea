-- Row counts of the two card products that the nightly refresh publishes, with their aliases.
WITH credit AS (
  SELECT DISTINCT d.debtor_id, d.check_digit, d.first_name, d.surname1, d.surname2, c.credit_limit, o.name
  FROM debtor d JOIN card c ON c.debtor_id = d.debtor_id JOIN instalment i ON i.card_no = c.card_no
       JOIN code_book o ON o.code_set = 'occupation' AND o.code_id = d.occupation_id
  WHERE upper(o.name) NOT LIKE '%INGENIERO%'
)
SELECT 'card_adjustment' AS name, 'table' AS kind, 'card_analysis' AS alias, count(*) AS rows
FROM card_txn t JOIN code_book b ON b.code_set = 'branch' AND b.code_id = t.branch_id WHERE upper(b.name) LIKE 'A%' AND t.amount >= 200000
UNION ALL SELECT 'debtor_credit', 'view', 'available_credit', count(*) FROM credit
