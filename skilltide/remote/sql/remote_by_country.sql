-- uses: folded_jobs
SELECT country_code, count(*) AS total_jobs, count(DISTINCT job_title) AS unique_job_titles,
       count(DISTINCT company_name) AS unique_companies, avg(salary_avg) AS avg_salary,
       count(*) FILTER (has_salary_info) AS jobs_with_salary,
       (SELECT job_title FROM folded_jobs WHERE country_code = j.country_code AND job_title IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS most_common_job,
       (SELECT company_name FROM folded_jobs WHERE country_code = j.country_code AND company_name IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS most_common_company,
       (SELECT coalesce(list(counted ORDER BY jobs DESC, label), [])
        FROM (SELECT job_level_standardized AS label, count(*) AS jobs FROM folded_jobs
              WHERE country_code = j.country_code GROUP BY 1) counted) AS job_level_distribution
FROM folded_jobs j GROUP BY country_code ORDER BY total_jobs DESC, country_code LIMIT 10
