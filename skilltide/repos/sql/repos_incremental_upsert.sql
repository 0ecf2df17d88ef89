-- uses: timed_snapshots repos_silver_load
WITH loads AS (
    SELECT repo_id,
           CASE WHEN collected < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 1
                WHEN collected < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 2 ELSE 3 END AS load_no
    FROM timed_snapshots
)
SELECT repo_id, repo_name, technology, stars_count, forks_count, collected_at, activity_level,
       data_quality_score, min(load_no) AS first_load, max(load_no) AS last_load
FROM repos_silver_load JOIN loads USING (repo_id) GROUP BY ALL
