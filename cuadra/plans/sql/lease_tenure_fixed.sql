-- Lease length at 2026-10-07 00:00 in 365-day years, kept from 365 days.
WITH d AS (
  SELECT property_id, tenant_id, start_date, end_date,
         date_diff('second', CAST(start_date AS TIMESTAMP), coalesce(CAST(end_date AS TIMESTAMP), TIMESTAMP '2026-10-07 00:00:00')) / 86400.0 AS days_f
  FROM lease WHERE start_date IS NOT NULL
),
r AS (SELECT *, CAST(round(days_f) AS BIGINT) AS days_r FROM d WHERE days_f >= 365)
SELECT property_id, tenant_id,
       strftime(start_date, '%d') || '.' || (['ene','feb','mar','abr','may','jun','jul','ago','sep','oct','nov','dic'])[month(start_date)] || '.' || strftime(start_date, '%Y') AS start_date,
       coalesce(strftime(end_date, '%d') || '.' || (['ene','feb','mar','abr','may','jun','jul','ago','sep','oct','nov','dic'])[month(end_date)] || '.' || strftime(end_date, '%Y'), 'PROPIEDAD ACTUALMENTE ARRENDADA') AS end_date,
       CASE WHEN length(CAST(abs(days_r) AS VARCHAR)) > 4 THEN '######'
            ELSE lpad(CASE WHEN days_r < 0 THEN '-' ELSE '' END || replace(format('{:,}', abs(days_r)), ',', '.'), 6, ' ') END AS days,
       CAST(round(days_f / 365) AS BIGINT) AS years,
       CASE WHEN days_f / 365 >= 10 THEN 'COMPROMISO DE VENTA' WHEN days_f / 365 >= 5 THEN 'CLIENTE ANTIGUO' ELSE 'CLIENTE NUEVO' END AS tenure_class
FROM r
