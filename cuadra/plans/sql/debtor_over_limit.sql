-- Debtors whose outstanding instalments as of 2026-06-30 exceed their summed credit limits.
WITH i AS (SELECT DISTINCT * FROM instalment),
o AS (
  SELECT card_no, sum(amount) AS amt FROM i
  WHERE due_date IS NOT NULL AND (paid_on IS NULL OR paid_on > DATE '2026-06-30') GROUP BY card_no
),
g AS (
  SELECT c.debtor_id, count(*) AS cards, coalesce(sum(c.credit_limit), 0) AS total_limit, coalesce(sum(o.amt), 0) AS outstanding
  FROM card c LEFT JOIN o ON o.card_no = c.card_no GROUP BY c.debtor_id
)
SELECT g.debtor_id, g.cards, CAST(g.total_limit AS BIGINT) AS total_limit, CAST(g.outstanding AS BIGINT) AS outstanding,
       CAST(g.outstanding - g.total_limit AS BIGINT) AS excess
FROM g JOIN debtor d ON d.debtor_id = g.debtor_id WHERE g.outstanding > g.total_limit
