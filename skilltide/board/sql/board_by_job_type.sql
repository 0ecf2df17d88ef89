-- uses: board_silver_load
SELECT job_type, count(*) AS job_count, avg(data_quality_score) AS avg_quality_score,
       avg(tech_count) AS avg_tech_count, count(DISTINCT country_code) AS country_count,
       (SELECT coalesce(list(label ORDER BY n DESC, label)[:5], [])
        FROM (SELECT primary_technology AS label, count(*) AS n FROM board_silver_load
              WHERE job_type = b.job_type GROUP BY 1) counted) AS top_technologies,
       (SELECT coalesce(list(counted ORDER BY jobs DESC, label)[:5], [])
        FROM (SELECT country_code AS label, count(*) AS jobs FROM board_silver_load
              WHERE job_type = b.job_type GROUP BY 1) counted) AS country_distribution
FROM board_silver_load b GROUP BY job_type
