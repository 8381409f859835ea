-- Monthly account of what is owed to each clinic unit.
WITH d AS (SELECT DISTINCT voucher_id, recorded_at, doctor_id, coalesce(cost, 0) AS cost FROM voucher),
v AS (SELECT *, lag(cost) OVER w AS before, last_value(doctor_id) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS doctor
      FROM d WINDOW w AS (PARTITION BY voucher_id ORDER BY recorded_at)),
p AS (SELECT payment_id, any_value(voucher_id) AS voucher_id, any_value(paid_at) AS paid_at, coalesce(any_value(amount), 0) AS amount FROM payment GROUP BY payment_id),
e AS (
  SELECT doctor, recorded_at AS entered_at, CASE WHEN before IS NULL THEN cost ELSE 0 END AS billed, coalesce(cost - before, 0) AS corrected, 0 AS collected FROM v
  UNION ALL
  SELECT o.doctor, p.paid_at, 0, 0, p.amount FROM p JOIN (SELECT DISTINCT voucher_id, doctor FROM v) o ON o.voucher_id = p.voucher_id
),
m AS (SELECT doctor.unit_id, CAST(date_trunc('month', entered_at) AS DATE) AS month, sum(billed) AS billed, sum(corrected) AS corrected, sum(collected) AS collected
      FROM e LEFT JOIN doctor ON doctor.doctor_id = e.doctor GROUP BY ALL),
c AS (SELECT unit_id, CAST(unnest(range(min(month), (SELECT max(month) FROM m) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS month FROM m GROUP BY unit_id),
a AS (SELECT c.unit_id, c.month, coalesce(m.billed, 0) AS billed, coalesce(m.corrected, 0) AS corrected, coalesce(m.collected, 0) AS collected
      FROM c LEFT JOIN m ON m.unit_id IS NOT DISTINCT FROM c.unit_id AND m.month = c.month),
b AS (SELECT *, sum(billed + corrected - collected) OVER (PARTITION BY unit_id ORDER BY month) AS closing FROM a)
SELECT unit_id, month, closing - billed - corrected + collected AS opening, billed, corrected, collected, closing FROM b
