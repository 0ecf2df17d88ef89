-- uses: salary_silver_load
SELECT job_title, count(*) AS total_records, count(DISTINCT country_code) AS countries_available,
       sum((100 * average_salary)::BIGINT) / (100 * count(average_salary)) AS avg_salary,
       max(average_salary) AS max_salary
FROM salary_silver_load GROUP BY job_title ORDER BY total_records DESC, job_title LIMIT 10
