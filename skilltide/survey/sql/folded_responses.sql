-- uses: survey_silver_load
SELECT * REPLACE (
    lower(country) AS country, lower(primary_role) AS primary_role, lower(primary_language) AS primary_language)
FROM survey_silver_load
