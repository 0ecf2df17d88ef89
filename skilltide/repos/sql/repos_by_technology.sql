-- uses: repos_silver_load
SELECT technology, count(*) AS repository_count, avg(stars_count) AS avg_stars, avg(forks_count) AS avg_forks,
       avg(popularity_score) AS avg_popularity_score, sum(stars_count)::BIGINT AS total_stars,
       max(stars_count) AS max_stars,
       count(*) FILTER (activity_level = 'low') AS low_count,
       count(*) FILTER (activity_level = 'medium') AS medium_count,
       count(*) FILTER (activity_level = 'high') AS high_count
FROM repos_silver_load GROUP BY technology ORDER BY repository_count DESC, technology LIMIT 20
