-- Outstanding instalments and available credit per card as of 2026-06-30.
WITH i AS (SELECT DISTINCT * FROM instalment),
o AS (
  SELECT card_no, count(*) AS n, sum(amount) AS amt FROM i
  WHERE due_date IS NOT NULL AND (paid_on IS NULL OR paid_on > DATE '2026-06-30') GROUP BY card_no
)
SELECT c.card_no, c.debtor_id, c.credit_limit, coalesce(o.n, 0) AS outstanding_count, CAST(coalesce(o.amt, 0) AS BIGINT) AS outstanding_amount,
       CAST(c.credit_limit - coalesce(o.amt, 0) AS BIGINT) AS available,
       CASE WHEN c.credit_limit IS NOT NULL AND c.credit_limit <> 0 THEN coalesce(o.amt, 0) / c.credit_limit END AS utilization
FROM card c LEFT JOIN o ON o.card_no = c.card_no
