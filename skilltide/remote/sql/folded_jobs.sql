-- uses: remote_silver_load
SELECT * REPLACE (lower(job_title) AS job_title, lower(company_name) AS company_name) FROM remote_silver_load
