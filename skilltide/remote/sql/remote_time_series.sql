-- uses: folded_jobs
SELECT strftime(processed_date, '%Y-%m-%d') AS period_label, count(*) AS total_jobs,
       count(DISTINCT job_title) AS unique_job_titles, count(DISTINCT company_name) AS unique_companies,
       count(DISTINCT country_code) AS countries_active, avg(salary_avg) AS avg_salary,
       count(*) FILTER (has_salary_info) AS jobs_with_salary
FROM folded_jobs GROUP BY ALL
