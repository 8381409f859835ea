-- Mean fee, mean rent and count per type code, for types whose mean rent reaches 600000.
WITH g AS (
  SELECT type_code, CAST(round(avg(common_fee)) AS BIGINT) AS fee, CAST(round(avg(rent)) AS BIGINT) AS rent_r,
         count(type_code) AS property_count
  FROM property GROUP BY type_code
  HAVING count(rent) > 0 AND avg(rent) >= 600000
)
SELECT type_code,
       CASE type_code WHEN 'A' THEN 'Casa' WHEN 'B' THEN 'Departamento' WHEN 'C' THEN 'Local' WHEN 'D' THEN 'Parcela sin casa' WHEN 'E' THEN 'Parcela con casa' END AS description,
       lpad(CASE WHEN fee IS NULL THEN NULL WHEN length(CAST(abs(fee) AS VARCHAR)) > 9 THEN '#############'
            ELSE lpad(CASE WHEN fee < 0 THEN '-' ELSE '' END || '$' || replace(format('{:,}', abs(fee)), ',', '.'), 13, ' ') END, 20, ' ') AS avg_fee,
       property_count,
       lpad(CASE WHEN length(CAST(abs(rent_r) AS VARCHAR)) > 9 THEN '#############'
            ELSE lpad(CASE WHEN rent_r < 0 THEN '-' ELSE '' END || '$' || replace(format('{:,}', abs(rent_r)), ',', '.'), 13, ' ') END, 23, ' ') AS avg_rent
FROM g
