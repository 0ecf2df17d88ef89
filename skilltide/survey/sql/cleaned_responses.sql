-- uses: white_space rule_sets
WITH answered AS (
    SELECT survey_year, trim(country, blanks) AS place, education_level, trim(salary_usd, blanks) AS pay,
           [[trim(item, blanks) FOR item IN string_split(if(lower(text) = 'nan', NULL, text), ';')]
            FOR text IN [developer_type, languages_worked, databases_worked, platforms_worked, webframes_worked,
                         tools_tech_worked]] AS lists,
           CASE WHEN NOT contains(pay, '_') AND try_cast(pay AS DOUBLE) BETWEEN 1000 AND 1000000
                THEN try_cast(pay AS DECIMAL(30, 12)) END AS own_salary
    FROM (SELECT DISTINCT * FROM survey_answers), white_space
)
SELECT survey_year,
       coalesce((SELECT mapped_to FROM rule_sets WHERE rule_set = 'survey_country' AND term = place),
                place, 'unknown') AS country,
       coalesce((SELECT mapped_to FROM rule_sets WHERE rule_set = 'survey_role' AND term = lists[1][1]),
                lists[1][1], 'unknown') AS primary_role,
       coalesce((SELECT arg_max(mapped_to, rule_no) FROM rule_sets
                 WHERE rule_set = 'education' AND regexp_matches(education_level, term, 'i')), 'other') AS education,
       coalesce(own_salary::DECIMAL(10, 2), (avg(own_salary) OVER ())::VARCHAR::DECIMAL(10, 2)) AS salary_usd,
       nullif(array_to_string([item FOR item IN flatten(lists[2:]) IF item <> ''], ';'), '') AS technologies_used,
       coalesce(lists[2][1], 'unknown') AS primary_language, own_salary IS NOT NULL AS has_own_salary
FROM answered
