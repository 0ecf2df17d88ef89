-- uses: survey_silver_load country_members technology_members
WITH coded AS (
    SELECT survey_year, lower(primary_language) AS technology_key, salary_usd, processed_at,
           coalesce(board.mapped_to, iso.mapped_to) AS code
    FROM survey_silver_load
    LEFT JOIN rule_sets board ON board.rule_set = 'board_country' AND board.term = lower(country)
    LEFT JOIN rule_sets iso ON iso.rule_set = 'iso_country' AND iso.term = country
    WHERE primary_language <> ''
)
SELECT survey_year, country_code, technology_key, technology_name, technology_type,
       max(processed_at)::DATE AS date_key, 'survey' AS source_name, count(*) AS developer_count,
       ((2 * sum((100 * salary_usd)::BIGINT) + count(salary_usd))::BIGINT // (2 * count(salary_usd)) * 0.01)
           ::DECIMAL(10, 2) AS avg_developer_salary
FROM coded LEFT JOIN country_members ON country_code = code LEFT JOIN technology_members USING (technology_key)
GROUP BY 1, 2, 3, 4, 5
