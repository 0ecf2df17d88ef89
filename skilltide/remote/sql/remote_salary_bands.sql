-- uses: folded_jobs
WITH banded AS (
    SELECT *, CASE WHEN salary_avg < 30000 THEN '0-30000' WHEN salary_avg < 50000 THEN '30000-50000'
                   WHEN salary_avg < 70000 THEN '50000-70000' WHEN salary_avg < 100000 THEN '70000-100000'
                   ELSE '100000+' END AS salary_range
    FROM folded_jobs WHERE salary_avg >= 0
)
SELECT salary_range, count(*) AS job_count, avg(salary_avg) AS avg_salary,
       list_sort(list(DISTINCT country_code)) AS countries,
       (SELECT coalesce(list(label ORDER BY n DESC, label NULLS FIRST)[:5], [])
        FROM (SELECT job_title AS label, count(*) AS n FROM banded
              WHERE salary_range = b.salary_range GROUP BY 1) counted) AS popular_job_titles,
       (SELECT coalesce(list(label ORDER BY n DESC, label NULLS FIRST)[:5], [])
        FROM (SELECT company_name AS label, count(*) AS n FROM banded
              WHERE salary_range = b.salary_range GROUP BY 1) counted) AS popular_companies,
       (SELECT coalesce(list(counted ORDER BY jobs DESC, label), [])
        FROM (SELECT job_level_standardized AS label, count(*) AS jobs FROM banded
              WHERE salary_range = b.salary_range GROUP BY 1) counted) AS job_level_distribution
FROM banded b GROUP BY salary_range
