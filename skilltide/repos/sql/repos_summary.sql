-- uses: repos_silver_load
SELECT count(*) AS total_repositories, avg(stars_count) AS avg_stars, max(stars_count) AS max_stars,
       min(stars_count) AS min_stars, avg(forks_count) AS avg_forks, avg(popularity_score) AS avg_popularity_score,
       avg(data_quality_score) AS avg_quality_score, count(DISTINCT technology) AS unique_technologies,
       count(*) FILTER (activity_level = 'low') AS low_count,
       count(*) FILTER (activity_level = 'medium') AS medium_count,
       count(*) FILTER (activity_level = 'high') AS high_count
FROM repos_silver_load
