-- uses: folded_jobs
SELECT job_title, count(*) AS total_jobs, count(DISTINCT country_code) AS countries_available,
       count(DISTINCT company_name) AS companies_hiring, avg(salary_avg) AS avg_salary,
       min(salary_min) AS min_salary, max(salary_max) AS max_salary,
       count(*) FILTER (has_salary_info) AS jobs_with_salary,
       (SELECT coalesce(list(label ORDER BY n DESC, label)[:3], [])
        FROM (SELECT country_code AS label, count(*) AS n FROM folded_jobs
              WHERE job_title IS NOT DISTINCT FROM j.job_title GROUP BY 1) counted) AS top_countries,
       (SELECT coalesce(list(label ORDER BY n DESC, label NULLS FIRST)[:3], [])
        FROM (SELECT company_name AS label, count(*) AS n FROM folded_jobs
              WHERE job_title IS NOT DISTINCT FROM j.job_title GROUP BY 1) counted) AS top_companies
FROM folded_jobs j GROUP BY job_title ORDER BY total_jobs DESC, job_title NULLS FIRST LIMIT 10
