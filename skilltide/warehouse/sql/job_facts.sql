-- uses: board_silver_load
SELECT url, processed_at::DATE AS date_key, nullif(country_code, 'unknown') AS country_code,
       nullif(lower(company), '') AS company_key, nullif(lower(job_title_category), '') AS role_key,
       'board' AS source_name, job_title,
       if(b.job_type IN ('full_time', 'part_time'), b.job_type, 'unknown') AS job_type,
       CASE b.job_type WHEN 'senior' THEN 'senior' WHEN 'junior' THEN 'junior' WHEN 'internship' THEN 'junior'
                       WHEN 'mid_level' THEN 'mid' ELSE 'unknown' END AS seniority,
       data_quality_score
FROM board_silver_load b
