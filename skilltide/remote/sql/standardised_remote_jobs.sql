-- uses: white_space rule_sets remote_jobs_ingest
-- Every version of a job, from the bronze postings (without a response_id) and from the feed's replies.
WITH versions AS (
    SELECT *, lower(trim(job_geo, blanks)) AS place,
           [if(isfinite(try_cast(bound AS DOUBLE)) AND NOT contains(bound, '_'), try_cast(bound AS DOUBLE), NULL)
            FOR bound IN [annual_salary_min, annual_salary_max]] AS bounds
    FROM (FROM remote_postings UNION ALL BY NAME FROM remote_jobs_ingest), white_space
)
SELECT job_id::VARCHAR AS job_id, trim(job_title, ' ') AS job_title, trim(company_name, ' ') AS company_name,
       company_logo, trim(job_geo, ' ') AS job_location,
       coalesce((SELECT first(mapped_to ORDER BY term <> place, rule_no) FROM rule_sets
                 WHERE rule_set = 'remote_country' AND contains(place, term)), 'unknown') AS country_code,
       job_level,
       CASE WHEN job_level ILIKE '%senior%' THEN 'Senior' WHEN job_level ILIKE '%junior%' THEN 'Junior'
            WHEN job_level ILIKE '%mid%' THEN 'Mid-level' WHEN job_level ILIKE '%entry%' THEN 'Entry-level'
            ELSE 'Not specified' END AS job_level_standardized,
       job_type,
       CASE WHEN job_type ILIKE '%full%' THEN 'Full-time' WHEN job_type ILIKE '%part%' THEN 'Part-time'
            WHEN job_type ILIKE '%contract%' THEN 'Contract' WHEN job_type ILIKE '%freelance%' THEN 'Freelance'
            ELSE 'Not specified' END AS job_type_standardized,
       pub_date AS publication_date, trim(job_excerpt, ' ') AS job_description, url AS job_url, job_tags,
       coalesce(len(job_tags), 0)::INTEGER AS tags_count, job_industry, bounds[1] AS salary_min,
       bounds[2] AS salary_max, (bounds[1] + bounds[2]) / 2 AS salary_avg, salary_currency,
       list_count(bounds) > 0 AS has_salary_info, fetched_at AS processed_date, 100 AS data_quality_score,
       response_id, item_no
FROM versions
