-- uses: repos_silver_load
SELECT count(*) AS repository_count, count(DISTINCT technology) AS unique_technologies,
       avg(data_quality_score) AS avg_quality_score,
       (SELECT coalesce(list(counted ORDER BY repositories DESC, label)[:10], [])
        FROM (SELECT technology AS label, count(*) AS repositories FROM repos_silver_load
              GROUP BY 1) counted) AS top_technologies,
       (SELECT coalesce(list(counted ORDER BY repositories DESC, label), [])
        FROM (SELECT activity_level AS label, count(*) AS repositories FROM repos_silver_load
              GROUP BY 1) counted) AS activity_levels
FROM repos_silver_load
