-- Visits, late visits (after 17:15 as text) and late cost per insurer and year.
SELECT p.insurer_id, i.name AS insurer, CAST(year(v.voucher_date) AS INTEGER) AS year, count(*) AS visits,
       count(*) FILTER (WHERE v.visit_time > '17:15') AS late_visits,
       CAST(coalesce(sum(v.cost) FILTER (WHERE v.visit_time > '17:15'), 0) AS BIGINT) AS late_cost,
       count(*) FILTER (WHERE v.visit_time > '17:15') / count(*) AS late_share
FROM voucher v JOIN patient p ON p.patient_id = v.patient_id JOIN code_book i ON i.code_set = 'insurer' AND i.code_id = p.insurer_id
GROUP BY ALL
