-- Monthly voucher revenue when the books closed (five days after the month) and now.
WITH v AS (SELECT DISTINCT voucher_id, recorded_at, voucher_date, cost FROM voucher),
r AS (SELECT *, date_trunc('month', voucher_date)::date AS month, lead(recorded_at) OVER (PARTITION BY voucher_id ORDER BY recorded_at) AS replaced FROM v),
c AS (SELECT * FROM r WHERE recorded_at < month + INTERVAL 1 MONTH + INTERVAL 5 DAY AND (replaced IS NULL OR replaced >= month + INTERVAL 1 MONTH + INTERVAL 5 DAY)),
n AS (SELECT r.*, NOT EXISTS (SELECT 1 FROM c WHERE c.month = r.month AND c.voucher_id = r.voucher_id) AS late FROM r WHERE replaced IS NULL),
cm AS (SELECT month, count(*) AS vouchers, coalesce(sum(cost), 0) AS revenue FROM c GROUP BY month),
nm AS (SELECT month, count(*) AS vouchers, coalesce(sum(cost), 0) AS revenue, coalesce(sum(cost) FILTER (late), 0) AS late FROM n GROUP BY month)
SELECT coalesce(cm.month, nm.month) AS month, coalesce(cm.vouchers, 0) AS closed_vouchers, coalesce(cm.revenue, 0) AS closed_revenue, coalesce(late, 0) AS late_revenue,
       coalesce(nm.revenue, 0) - coalesce(cm.revenue, 0) - coalesce(late, 0) AS corrected_revenue, coalesce(nm.vouchers, 0) AS current_vouchers, coalesce(nm.revenue, 0) AS current_revenue
FROM cm FULL JOIN nm ON cm.month = nm.month
