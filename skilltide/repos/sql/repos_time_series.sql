-- uses: repos_silver_load
SELECT strftime(created_at, '%Y-%m') AS period_label, count(*) AS repository_count, avg(stars_count) AS avg_stars,
       avg(popularity_score) AS avg_popularity_score, 'all' AS technology
FROM repos_silver_load GROUP BY period_label
