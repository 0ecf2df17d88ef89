-- uses: white_space
WITH respondents AS (
    SELECT row_number() OVER () AS respondent, * FROM (SELECT DISTINCT * FROM survey_answers)
), items AS (
    SELECT respondent, survey_year, true AS used, unnest(string_split(languages_worked, ';')) AS item
    FROM respondents
    UNION ALL
    SELECT respondent, survey_year, false, unnest(string_split(languages_want, ';')) FROM respondents
), choices AS (
    SELECT respondent, survey_year, lower(trim(item, blanks)) AS language_name,
           bool_or(used) AS uses, bool_or(NOT used) AS wants
    FROM items, white_space WHERE language_name NOT IN ('', 'nan') GROUP BY ALL
), years AS (
    SELECT survey_year, count(DISTINCT respondent) FILTER (uses) AS users FROM choices GROUP BY ALL
)
SELECT survey_year, language_name, count(*) FILTER (uses) AS using_count, count(*) FILTER (wants) AS wanting_count,
       count(*) FILTER (uses AND wants) AS keeping_count, 100 * using_count / nullif(users, 0) AS usage_pct,
       100 * keeping_count / nullif(using_count, 0) AS keeping_pct
FROM choices JOIN years USING (survey_year) GROUP BY survey_year, language_name, users
