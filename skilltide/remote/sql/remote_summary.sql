-- uses: folded_jobs
SELECT count(*) AS total_records, count(DISTINCT job_title) AS unique_job_titles,
       count(DISTINCT company_name) AS unique_companies, count(DISTINCT country_code) AS countries_covered,
       count(*) FILTER (has_salary_info) AS jobs_with_salary, avg(salary_avg) AS avg_salary,
       (SELECT coalesce(list(counted ORDER BY jobs DESC, label), [])
        FROM (SELECT job_level_standardized AS label, count(*) AS jobs FROM folded_jobs
              GROUP BY 1) counted) AS job_level_distribution,
       (SELECT coalesce(list(counted ORDER BY jobs DESC, label), [])
        FROM (SELECT job_type_standardized AS label, count(*) AS jobs FROM folded_jobs
              GROUP BY 1) counted) AS job_type_distribution,
       (SELECT coalesce(list(counted ORDER BY jobs DESC, label)[:5], [])
        FROM (SELECT country_code AS label, count(*) AS jobs FROM folded_jobs
              GROUP BY 1) counted) AS top_countries,
       (SELECT coalesce(list(counted ORDER BY jobs DESC, label NULLS FIRST)[:5], [])
        FROM (SELECT company_name AS label, count(*) AS jobs FROM folded_jobs
              GROUP BY 1) counted) AS top_companies
FROM folded_jobs
