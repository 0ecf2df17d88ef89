-- uses: gold_fact_tech_activity
SELECT count(*) AS total_jobs, count(DISTINCT [company_key]) AS total_companies,
       count(DISTINCT [country_code]) AS total_countries,
       (SELECT count(DISTINCT technology_key) FROM gold_fact_tech_activity) AS total_technologies,
       count(DISTINCT source_name) AS data_sources_count,
       (SELECT coalesce(list(counted ORDER BY jobs DESC, label), [])
        FROM (SELECT job_type AS label, count(*) AS jobs FROM job_facts
              GROUP BY 1) counted) AS job_types,
       (SELECT coalesce(list(counted ORDER BY jobs DESC, label), [])
        FROM (SELECT seniority AS label, count(*) AS jobs FROM job_facts
              GROUP BY 1) counted) AS seniority_levels
FROM job_facts
