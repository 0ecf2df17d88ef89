-- uses: folded_jobs
SELECT company_name, count(*) AS total_jobs, count(DISTINCT job_title) AS unique_job_titles,
       count(DISTINCT country_code) AS countries_present, avg(salary_avg) AS avg_salary,
       count(*) FILTER (has_salary_info) AS jobs_with_salary,
       (SELECT job_title FROM folded_jobs WHERE company_name IS NOT DISTINCT FROM j.company_name
        GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS FIRST LIMIT 1) AS most_common_job,
       (SELECT coalesce(list(counted ORDER BY jobs DESC, label), [])
        FROM (SELECT job_level_standardized AS label, count(*) AS jobs FROM folded_jobs
              WHERE company_name IS NOT DISTINCT FROM j.company_name GROUP BY 1) counted) AS job_level_distribution,
       (SELECT coalesce(list(label ORDER BY n DESC, label)[:3], [])
        FROM (SELECT country_code AS label, count(*) AS n FROM folded_jobs
              WHERE company_name IS NOT DISTINCT FROM j.company_name GROUP BY 1) counted) AS top_countries
FROM folded_jobs j GROUP BY company_name ORDER BY total_jobs DESC, company_name NULLS FIRST LIMIT 10
