-- uses: remote_silver_load
SELECT count(*) AS total_jobs, count(*) FILTER (has_salary_info) AS jobs_with_salary,
       (SELECT coalesce(list(counted ORDER BY jobs DESC, label), [])
        FROM (SELECT country_code AS label, count(*) AS jobs FROM remote_silver_load
              GROUP BY 1) counted) AS countries
FROM remote_silver_load
