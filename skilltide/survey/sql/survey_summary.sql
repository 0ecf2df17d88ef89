-- uses: folded_responses folded_mentions
SELECT count(*) AS total_responses, coalesce(list_sort(list(DISTINCT survey_year)), []) AS survey_years,
       sum((100 * salary_usd)::BIGINT) / (100 * count(salary_usd)) AS avg_salary,
       list(salary_usd ORDER BY salary_usd)[count(salary_usd) // 2 + 1] AS median_salary,
       count(DISTINCT country) AS unique_countries, count(DISTINCT primary_role) AS unique_roles,
       (SELECT count(DISTINCT technology) FROM folded_mentions) AS unique_technologies,
       coalesce(avg(data_quality_score), 0) AS avg_quality_score
FROM folded_responses
