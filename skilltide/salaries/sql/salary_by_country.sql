-- uses: salary_silver_load
SELECT country_code, count(*) AS total_records, count(DISTINCT job_title) AS unique_job_titles,
       sum((100 * average_salary)::BIGINT) / (100 * count(average_salary)) AS avg_salary,
       max(average_salary) AS max_salary,
       (SELECT job_title FROM salary_silver_load WHERE country_code = s.country_code
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS most_common_job
FROM salary_silver_load s GROUP BY country_code ORDER BY total_records DESC, country_code LIMIT 10
