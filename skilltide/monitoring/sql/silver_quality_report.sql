-- uses: trends_silver_load salary_silver_load salary_dispersion_load repos_silver_load
-- uses: survey_silver_load board_silver_load remote_silver_load
WITH tables(table_name, scores) AS (
    SELECT 'trends_silver', list(data_quality_score) FROM trends_silver_load
    UNION ALL SELECT 'salary_silver', list(data_quality_score) FROM salary_silver_load
    UNION ALL SELECT 'salary_dispersion', list(data_quality_score) FROM salary_dispersion_load
    UNION ALL SELECT 'repos_silver', list(data_quality_score) FROM repos_silver_load
    UNION ALL SELECT 'survey_silver', list(data_quality_score) FROM survey_silver_load
    UNION ALL SELECT 'board_silver', list(data_quality_score) FROM board_silver_load
    UNION ALL SELECT 'remote_silver', list(data_quality_score) FROM remote_silver_load
)
SELECT table_name, count(score) AS row_count, avg(score) AS avg_quality_score,
       count(*) FILTER (score >= 80) AS high_count, count(*) FILTER (score BETWEEN 60 AND 79) AS medium_count,
       count(*) FILTER (score < 60) AS low_count
FROM (SELECT table_name, unnest(coalesce(scores, [NULL])) AS score FROM tables) GROUP BY table_name
