-- Properties in districts 82, 84, 87 with bedrooms and rent under 800000, money as text.
WITH p AS (
  SELECT property_id, address, district_id, rent, common_fee,
         CAST(round(CAST(common_fee AS DECIMAL(20, 0)) * 1.1) AS BIGINT) AS fee_up
  FROM property
  WHERE district_id IN (82, 84, 87) AND bedrooms IS NOT NULL AND rent < 800000
)
SELECT property_id,
       upper(address) AS address,
       CASE WHEN rent IS NULL THEN NULL WHEN length(CAST(abs(rent) AS VARCHAR)) > 9 THEN '#############'
            ELSE lpad(CASE WHEN rent < 0 THEN '-' ELSE '' END || '$' || replace(format('{:,}', abs(rent)), ',', '.'), 13, ' ') END AS rent,
       CASE WHEN common_fee IS NULL THEN NULL WHEN length(CAST(abs(common_fee) AS VARCHAR)) > 9 THEN '#############'
            ELSE lpad(CASE WHEN common_fee < 0 THEN '-' ELSE '' END || '$' || replace(format('{:,}', abs(common_fee)), ',', '.'), 13, ' ') END AS common_fee,
       CASE WHEN fee_up IS NULL THEN NULL WHEN length(CAST(abs(fee_up) AS VARCHAR)) > 9 THEN '#############'
            ELSE lpad(CASE WHEN fee_up < 0 THEN '-' ELSE '' END || '$' || replace(format('{:,}', abs(fee_up)), ',', '.'), 13, ' ') END AS adjusted_fee,
       'Propiedad ubicada en comuna ' || CAST(district_id AS VARCHAR) AS location
FROM p
