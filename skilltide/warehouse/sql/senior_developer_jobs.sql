-- uses: job_facts country_members company_members role_members
SELECT url, date_key, job_title, country_name, company_name, role_title, role_type, job_type, seniority,
       source_name, data_quality_score
FROM job_facts
LEFT JOIN country_members USING (country_code)
LEFT JOIN company_members USING (company_key)
LEFT JOIN role_members USING (role_key)
WHERE year(date_key) = 2024 AND seniority ILIKE 'SENIOR' AND role_type ILIKE 'Developer'
