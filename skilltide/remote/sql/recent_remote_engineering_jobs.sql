-- uses: remote_silver_load
WITH written AS (
    SELECT *, if(salary_currency <> '', salary_currency, 'USD') AS currency,
           [format('{:,}', round_even(amount, 0)::BIGINT) FOR amount IN [salary_min, salary_max, salary_avg]] AS pay
    FROM remote_silver_load
)
SELECT job_id, job_title, company_name, country_code, job_level_standardized AS experience_level,
       job_type_standardized AS employment_type, has_salary_info,
       CASE WHEN salary_min <> 0 AND salary_max <> 0 THEN currency || ' ' || pay[1] || ' - ' || pay[2]
            WHEN salary_avg <> 0 THEN currency || ' ' || pay[3] || ' (avg)'
            ELSE 'Not specified' END AS salary_range_text,
       processed_date
FROM written
WHERE job_title ILIKE '%ENGINEER%' AND job_type_standardized = 'Full-time'
  AND processed_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
