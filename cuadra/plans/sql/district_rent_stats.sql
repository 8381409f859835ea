-- Rent count, mean, exact median and range per district.
SELECT district_id, count(*) AS properties, count(rent) AS rented_values, avg(rent) AS mean_rent,
       CAST(quantile_cont(rent, 0.5) AS DOUBLE) AS median_rent, min(rent) AS min_rent, max(rent) AS max_rent
FROM property WHERE district_id IS NOT NULL
GROUP BY district_id HAVING count(rent) > 0
