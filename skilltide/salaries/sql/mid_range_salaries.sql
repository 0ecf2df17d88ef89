-- uses: salary_silver_load
SELECT point_date, job_title, country_code, average_salary, true AS has_salary_data, 'high' AS quality_level
FROM salary_silver_load
WHERE job_title ILIKE '%-JOBS%' AND point_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-01'
  AND average_salary BETWEEN 35000 AND 90000
