-- uses: salary_silver_load
SELECT strftime(point_date, '%Y-%m') AS period_label, count(*) AS total_records,
       count(DISTINCT job_title) AS unique_job_titles, count(DISTINCT country_code) AS countries_active,
       sum((100 * average_salary)::BIGINT) / (100 * count(average_salary)) AS avg_salary
FROM salary_silver_load GROUP BY ALL
