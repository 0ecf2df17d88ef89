-- uses: survey_silver_load
SELECT survey_year, country, primary_role, education, salary_usd, salary_range, primary_language,
       string_split(technologies_used, ';') AS technologies_list,
       len(technologies_list)::INTEGER AS technologies_count, data_quality_score
FROM survey_silver_load
WHERE survey_year BETWEEN 2022 AND 2024 AND primary_role ILIKE '%END%' AND technologies_used ILIKE '%sql%'
  AND salary_usd BETWEEN 30000 AND 200000 AND data_quality_score >= 80
