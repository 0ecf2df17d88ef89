-- uses: repos_silver_load
SELECT row_number() OVER (ORDER BY popularity_score DESC, repo_id) AS list_position, repo_id, repo_name,
       technology, stars_count, forks_count, popularity_score, activity_level, created_at,
       count(*) OVER () AS total_matches
FROM repos_silver_load
WHERE stars_count BETWEEN 1 AND 100000 AND created_at >= TIMESTAMPTZ '2009-01-01 00:00:00+00'
  AND data_quality_score >= 75
QUALIFY list_position BETWEEN 101 AND 200
