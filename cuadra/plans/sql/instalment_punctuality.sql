-- Instalments due before 2026-06-30 per debtor: on time, late, unpaid and mean days late.
WITH i AS (SELECT DISTINCT * FROM instalment WHERE due_date < DATE '2026-06-30'),
c AS (
  SELECT c.debtor_id, i.due_date, i.paid_on,
         i.paid_on IS NOT NULL AND i.paid_on <= DATE '2026-06-30' AND i.paid_on > i.due_date AS late,
         i.paid_on IS NULL OR i.paid_on > DATE '2026-06-30' AS open
  FROM i JOIN card c ON c.card_no = i.card_no
)
SELECT debtor_id, count(*) AS due, count(*) FILTER (WHERE NOT late AND NOT open) AS on_time, count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE open) AS unpaid, avg(date_diff('day', due_date, paid_on)) FILTER (WHERE late) AS mean_days_late,
       count(*) FILTER (WHERE NOT late AND NOT open) / count(*) AS on_time_share
FROM c GROUP BY debtor_id
