-- uses: parsed_responses
WITH items AS (
    SELECT response_id, fetched_at, entry.key AS place, entry.value AS job
    FROM parsed_responses, json_each(body -> '$.jobs') entry
    WHERE endpoint = 'remote_jobs' AND http_status = 200 AND json_type(body, '$.jobs') = 'ARRAY'
      AND json_type(entry.value, '$.id') IN ('BIGINT', 'UBIGINT')
)
SELECT response_id, place::INTEGER + 1 AS item_no, (job ->> 'id')::BIGINT AS job_id,
       job ->> 'jobTitle' AS job_title, job ->> 'companyName' AS company_name,
       job ->> 'companyLogo' AS company_logo, job ->> 'jobGeo' AS job_geo, job ->> 'jobLevel' AS job_level,
       if(json_type(job, '$.jobType') = 'ARRAY', array_to_string(job ->> '$.jobType[*]', ', '),
          job ->> 'jobType') AS job_type,
       job ->> 'pubDate' AS pub_date, job ->> 'jobExcerpt' AS job_excerpt, job ->> 'url' AS url,
       if(json_type(job, '$.tags') = 'ARRAY', job ->> '$.tags[*]', NULL) AS job_tags,
       if(json_type(job, '$.jobIndustry') = 'ARRAY', array_to_string(job ->> '$.jobIndustry[*]', ', '),
          job ->> 'jobIndustry') AS job_industry,
       job ->> 'annualSalaryMin' AS annual_salary_min, job ->> 'annualSalaryMax' AS annual_salary_max,
       job ->> 'salaryCurrency' AS salary_currency, fetched_at
FROM items
