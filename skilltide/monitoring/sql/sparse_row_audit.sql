WITH checked AS (
    SELECT 'trend_points' AS table_name, 0.7 AS threshold,
           [keyword, country, point_date::VARCHAR, search_frequency::VARCHAR] AS cells
    FROM trend_points
    UNION ALL
    SELECT 'salary_history', 0.9,
           [keyword, country, point_date::VARCHAR, if(isnan(average_salary), NULL, average_salary::VARCHAR)]
    FROM salary_history
    UNION ALL
    SELECT 'salary_histograms', 0.9,
           [keyword, country, point_date::VARCHAR, salary_range, if(isnan(job_count), NULL, job_count::VARCHAR)]
    FROM salary_histograms
)
SELECT table_name, (len(cells) - list_count(cells))::INTEGER AS missing_values, count(*) AS row_count,
       missing_values / any_value(len(cells)) < any_value(threshold) AS is_kept
FROM checked GROUP BY table_name, missing_values
