-- uses: cleaned_responses
SELECT survey_year, country, primary_role, education, salary_usd,
       CASE WHEN salary_usd IS NULL THEN 'unknown' WHEN salary_usd < 50000 THEN 'under_50k'
            WHEN salary_usd < 80000 THEN '50k_80k' WHEN salary_usd < 120000 THEN '80k_120k'
            WHEN salary_usd < 180000 THEN '120k_180k' ELSE 'over_180k' END AS salary_range,
       technologies_used, primary_language, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS processed_at,
       least(100, 110 - if(technologies_used IS NULL, 30, 0) - if(salary_usd IS NULL, 10, 0)
                      - if(country = 'unknown', 10, 0) - if(primary_role = 'unknown', 15, 0)) AS data_quality_score
FROM cleaned_responses
