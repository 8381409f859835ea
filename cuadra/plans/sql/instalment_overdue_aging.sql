-- Overdue instalments per debtor in day buckets as of 2026-06-30.
WITH i AS (SELECT DISTINCT * FROM instalment),
o AS (
  SELECT c.debtor_id, i.amount, date_diff('day', i.due_date, DATE '2026-06-30') AS days
  FROM i JOIN card c ON c.card_no = i.card_no
  WHERE i.due_date < DATE '2026-06-30' AND (i.paid_on IS NULL OR i.paid_on > DATE '2026-06-30')
)
SELECT debtor_id, CASE WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' ELSE '>90' END AS bucket,
       count(*) AS instalments, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
FROM o GROUP BY ALL
