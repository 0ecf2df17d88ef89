-- uses: white_space rule_sets
SELECT DISTINCT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS processed_at, 85 AS data_quality_score
FROM (
    SELECT point_date, lower(trim(keyword, blanks)) AS job_title, mapped_to AS country_code,
           try_cast(average_salary::VARCHAR AS DECIMAL(15, 2)) AS average_salary
    FROM white_space, salary_history JOIN rule_sets ON rule_set = 'salary_country' AND term = country
)
WHERE job_title <> '' AND point_date IS NOT NULL AND average_salary IS NOT NULL
