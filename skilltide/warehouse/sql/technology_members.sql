-- uses: trends_silver_load repos_silver_load board_silver_load survey_silver_load
WITH names AS (
    SELECT keyword AS name FROM trends_silver_load
    UNION SELECT technology FROM repos_silver_load
    UNION SELECT primary_technology FROM board_silver_load
    UNION SELECT primary_language FROM survey_silver_load
), classes(members, kind, category) AS (
    VALUES (['python', 'javascript', 'java', 'c++', 'go', 'rust', 'php', 'ruby'], 'language', 'Programming Language'),
           (['react', 'vue', 'angular', 'django', 'flask', 'spring'], 'framework', 'Framework'),
           (['mysql', 'postgresql', 'mongodb', 'redis'], 'database', 'Database'),
           (['aws', 'azure', 'gcp', 'docker', 'kubernetes'], 'cloud', 'Cloud/DevOps')
)
SELECT lower(name) AS technology_key, min(name) AS technology_name, coalesce(kind, 'other') AS technology_type,
       coalesce(category, 'Other') AS technology_category
FROM names LEFT JOIN classes ON list_contains(members, lower(name))
WHERE name <> '' GROUP BY ALL
