-- uses: survey_silver_load board_silver_load
WITH roles AS (
    SELECT lower(title) AS role_key, min(title) AS role_title,
           list_position([regexp_matches(role_key, 'developer|engineer'), contains(role_key, 'data'),
                          contains(role_key, 'manager'), true], true) AS kind
    FROM (SELECT primary_role AS title FROM survey_silver_load UNION SELECT job_title_category FROM board_silver_load)
    WHERE title <> '' GROUP BY role_key
)
SELECT role_key, role_title, ['Development', 'Data', 'Management', 'Other'][kind] AS role_category,
       ['developer', 'data', 'management', 'other'][kind] AS role_type,
       if(regexp_matches(role_key, 'senior|lead'), 'senior', if(contains(role_key, 'junior'), 'junior', 'mid'))
           AS seniority_level
FROM roles
