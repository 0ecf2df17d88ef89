-- uses: trends_silver_load repos_silver_load job_facts gold_bridge_job_technologies
SELECT 'trends' AS source_name, point_date AS date_key, country_code, keyword AS technology_key, 0 AS job_count,
       0 AS stars_count, 0 AS forks_count, search_frequency::BIGINT AS search_volume, 0 AS popularity_score,
       data_quality_score
FROM trends_silver_load
UNION ALL
SELECT 'repos', processed_at::DATE, NULL, technology, 0, stars_count, forks_count, 0, popularity_score,
       data_quality_score
FROM repos_silver_load WHERE technology <> ''
UNION ALL
SELECT 'board', date_key, country_code, technology_key, count(*), 0, 0, 0, 0, 0
FROM job_facts JOIN gold_bridge_job_technologies USING (url) GROUP BY date_key, country_code, technology_key
