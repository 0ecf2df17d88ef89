-- uses: gold_fact_tech_activity country_members
SELECT j.country_code, country_name, count(*) AS total_jobs, count(DISTINCT company_key) AS total_companies,
       (SELECT list_sort(list(DISTINCT technology_key))[:5] FROM gold_fact_tech_activity
        WHERE country_code = j.country_code) AS technologies
FROM job_facts j JOIN country_members c ON c.country_code = j.country_code
GROUP BY j.country_code, country_name ORDER BY total_jobs DESC, j.country_code LIMIT 10
