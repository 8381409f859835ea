-- Debtors, cards, mean limit and instalment amount per occupation.
WITH i AS (SELECT card_no, sum(amount) AS amt FROM (SELECT DISTINCT * FROM instalment) GROUP BY card_no),
dc AS (SELECT d.debtor_id, d.occupation_id, c.card_no, c.credit_limit, i.amt FROM debtor d LEFT JOIN card c ON c.debtor_id = d.debtor_id LEFT JOIN i ON i.card_no = c.card_no)
SELECT dc.occupation_id, any_value(o.name) AS occupation, count(DISTINCT debtor_id) AS debtors, count(DISTINCT card_no) AS cards,
       avg(credit_limit) AS mean_limit, CAST(coalesce(sum(amt), 0) AS BIGINT) AS instalment_amount
FROM dc LEFT JOIN code_book o ON o.code_set = 'occupation' AND o.code_id = dc.occupation_id
GROUP BY dc.occupation_id
