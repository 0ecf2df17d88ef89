-- uses: board_silver_load remote_silver_load survey_silver_load repos_silver_load trends_silver_load
WITH sources AS (
    SELECT 'board' AS source, string_split(technologies, ',') AS names FROM board_silver_load
    UNION ALL BY NAME SELECT 'remote' AS source, job_tags AS names FROM remote_silver_load
    UNION ALL BY NAME
    SELECT 'survey' AS source, string_split(technologies_used, ';') AS names, salary_usd FROM survey_silver_load
    UNION ALL BY NAME SELECT 'repos' AS source, [technology] AS names, stars_count FROM repos_silver_load
    UNION ALL BY NAME SELECT 'trends' AS source, [keyword] AS names, search_frequency FROM trends_silver_load
), written AS (
    SELECT *, lower(trim(unnest(names), blanks)) AS name
    FROM (SELECT *, row_number() OVER () AS row_no FROM sources), white_space
), mentions AS (
    SELECT DISTINCT row_no, source, coalesce(mapped_to, name) AS technology, salary_usd, stars_count, search_frequency
    FROM written LEFT JOIN rule_sets ON rule_set = 'tech_alias' AND term = name
)
SELECT technology, count(*) FILTER (source = 'board') AS board_jobs,
       count(*) FILTER (source = 'remote') AS remote_jobs, count(*) FILTER (source = 'survey') AS developers,
       count(*) FILTER (source = 'repos') AS repositories, coalesce(sum(stars_count), 0)::BIGINT AS total_stars,
       sum((100 * salary_usd)::BIGINT) / (100 * count(salary_usd)) AS avg_developer_salary,
       avg(search_frequency) AS avg_search_frequency
FROM mentions WHERE technology NOT IN ('', 'unknown') GROUP BY technology
