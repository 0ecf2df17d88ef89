-- uses: repos_silver_load
WITH scored AS (
    SELECT *, unnest(['popularity', 'stars', 'forks']) AS sort_by,
           unnest([popularity_score, stars_count, forks_count]) AS score
    FROM repos_silver_load
)
SELECT sort_by, row_number() OVER (PARTITION BY sort_by ORDER BY score DESC, repo_id)::INTEGER AS rank_no,
       repo_id, repo_name, technology, stars_count, forks_count, popularity_score, activity_level, created_at
FROM scored QUALIFY rank_no <= 20
