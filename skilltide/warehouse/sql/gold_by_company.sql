-- uses: job_facts company_members country_members
SELECT company_name, count(*) AS total_jobs,
       list_sort(list(DISTINCT country_name), 'ASC', 'NULLS FIRST') AS countries_present
FROM job_facts JOIN company_members USING (company_key) LEFT JOIN country_members USING (country_code)
GROUP BY company_key, company_name HAVING total_jobs >= 2 ORDER BY total_jobs DESC, company_key LIMIT 20
