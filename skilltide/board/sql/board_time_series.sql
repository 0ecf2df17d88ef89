-- uses: board_silver_load
SELECT strftime(processed_at, '%Y-%m') AS period_label, count(*) AS job_count,
       avg(data_quality_score) AS avg_quality_score, count(DISTINCT primary_technology) AS technology_diversity,
       count(DISTINCT country_code) AS country_diversity
FROM board_silver_load GROUP BY ALL
