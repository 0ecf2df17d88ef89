-- uses: salary_silver_load salary_dispersion_load
SELECT row_kind, point_date, job_title, country_code, average_salary, salary_range, job_count, processed_at,
       data_quality_score
FROM (
    SELECT 'history' AS row_kind, * FROM salary_silver_load
    UNION ALL BY NAME
    SELECT 'dispersion' AS row_kind, * FROM salary_dispersion_load
)
