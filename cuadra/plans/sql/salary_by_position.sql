-- Salary statistics per doctor position.
SELECT d.position_id, any_value(p.name) AS position, count(*) AS doctors, count(salary) AS with_salary, min(salary) AS min_salary,
       max(salary) AS max_salary, avg(salary) AS mean_salary, CAST(quantile_cont(salary, 0.5) AS DOUBLE) AS median_salary
FROM doctor d LEFT JOIN code_book p ON p.code_set = 'position' AND p.code_id = d.position_id
GROUP BY d.position_id
