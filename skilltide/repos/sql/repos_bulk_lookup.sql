-- uses: repo_search_ingest repos_silver_load
SELECT wanted.repo_id, stored.repo_id IS NOT NULL AS is_known, repo_name, technology, stars_count, forks_count,
       popularity_score, activity_level, collected_at
FROM (SELECT DISTINCT repo_id FROM repo_search_ingest) wanted
LEFT JOIN repos_silver_load stored ON stored.repo_id = wanted.repo_id
