-- uses: white_space rule_sets
SELECT DISTINCT point_date, lower(trim(keyword, blanks)) AS job_title, mapped_to AS country_code, salary_range,
       job_count, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS processed_at, 80 AS data_quality_score
FROM white_space, salary_histograms JOIN rule_sets ON rule_set = 'salary_country' AND term = country
WHERE job_title <> '' AND point_date IS NOT NULL AND salary_range IS NOT NULL AND NOT isnan(job_count)
