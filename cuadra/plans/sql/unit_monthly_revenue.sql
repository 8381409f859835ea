-- Revenue per unit and month with the change against twelve months earlier.
WITH cur AS (SELECT * FROM voucher QUALIFY row_number() OVER (PARTITION BY voucher_id ORDER BY recorded_at DESC) = 1),
g AS (
  SELECT d.unit_id, u.name AS unit, CAST(date_trunc('month', c.voucher_date) AS DATE) AS month, count(*) AS vouchers,
         CAST(coalesce(sum(c.cost), 0) AS BIGINT) AS revenue
  FROM cur c JOIN doctor d ON d.doctor_id = c.doctor_id JOIN code_book u ON u.code_set = 'unit' AND u.code_id = d.unit_id
  GROUP BY ALL
)
SELECT g.unit_id, g.unit, g.month, g.vouchers, g.revenue, p.revenue AS prev_year_revenue,
       CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0 THEN g.revenue / p.revenue - 1 END AS growth
FROM g LEFT JOIN g p ON p.unit_id = g.unit_id AND p.month = CAST(g.month - INTERVAL 12 MONTH AS DATE)
