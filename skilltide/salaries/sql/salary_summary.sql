-- uses: salary_silver_load
SELECT count(*) AS total_records, count(DISTINCT job_title) AS unique_job_titles,
       count(DISTINCT country_code) AS countries_covered,
       sum((100 * average_salary)::BIGINT) / (100 * count(average_salary)) AS avg_salary,
       max(average_salary) AS max_salary, min(average_salary) AS min_salary,
       min(point_date) AS earliest_date, max(point_date) AS latest_date
FROM salary_silver_load
