-- uses: repos_silver_load
SELECT activity_level, count(*) AS repository_count, avg(stars_count) AS avg_stars, avg(forks_count) AS avg_forks,
       avg(popularity_score) AS avg_popularity_score, avg(days_since_creation) AS avg_days_since_creation,
       avg(data_quality_score) AS avg_quality_score
FROM repos_silver_load GROUP BY activity_level
