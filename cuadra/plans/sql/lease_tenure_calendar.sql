-- Lease length as of now: fractional days, calendar years and tenure class, kept from 365 days.
WITH clock AS (SELECT CAST(date_trunc('second', current_localtimestamp()) AS TIMESTAMP) AS now_ts),
l AS (
  SELECT l.property_id, l.tenant_id, l.start_date, l.end_date,
         CAST(l.start_date AS TIMESTAMP) AS s_ts,
         coalesce(CAST(l.end_date AS TIMESTAMP), c.now_ts) AS e_ts
  FROM lease l, clock c
  WHERE l.start_date IS NOT NULL
),
d AS (
  SELECT *, date_diff('second', s_ts, e_ts) / 86400.0 AS days_f,
         (year(e_ts) - year(s_ts)) * 12 + (month(e_ts) - month(s_ts)) +
         CASE WHEN day(e_ts) = day(s_ts) OR (day(e_ts) = day(last_day(e_ts)) AND day(s_ts) = day(last_day(s_ts))) THEN 0
              ELSE ((day(e_ts) - day(s_ts)) * 86400 + (epoch(e_ts) - epoch(date_trunc('day', e_ts))) - (epoch(s_ts) - epoch(date_trunc('day', s_ts)))) / (31.0 * 86400) END AS months
  FROM l
),
r AS (SELECT *, CAST(round(days_f) AS BIGINT) AS days_r FROM d WHERE days_f >= 365)
SELECT property_id, tenant_id,
       strftime(start_date, '%d') || '. ' || (['ene','feb','mar','abr','may','jun','jul','ago','sep','oct','nov','dic'])[month(start_date)] || '. ' || strftime(start_date, '%Y') AS start_date,
       coalesce(strftime(end_date, '%d') || '. ' || (['ene','feb','mar','abr','may','jun','jul','ago','sep','oct','nov','dic'])[month(end_date)] || '. ' || strftime(end_date, '%Y'), 'PROPIEDAD ACTUALMENTE ARRENDAD') AS end_date,
       CASE WHEN length(CAST(abs(days_r) AS VARCHAR)) > 5 THEN '#######'
            ELSE lpad(CASE WHEN days_r < 0 THEN '-' ELSE '' END || replace(format('{:,}', abs(days_r)), ',', '.'), 7, ' ') END AS days,
       CAST(round(months / 12) AS BIGINT) AS years,
       CASE WHEN days_f / 365 >= 10 THEN 'COMPROMISO DE VENTA' WHEN days_f / 365 >= 5 THEN 'CLIENTE ANTIGUO' ELSE 'CLIENTE NUEVO' END AS tenure_class
FROM r
