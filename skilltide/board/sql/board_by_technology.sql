-- uses: board_silver_load
SELECT primary_technology, count(*) AS job_count, avg(data_quality_score) AS avg_quality_score,
       count(DISTINCT country_code) AS country_count, avg(tech_count) AS avg_tech_count,
       (SELECT coalesce(list(counted ORDER BY jobs DESC, label), [])
        FROM (SELECT job_type AS label, count(*) AS jobs FROM board_silver_load
              WHERE primary_technology = b.primary_technology GROUP BY 1) counted) AS job_type_distribution,
       (SELECT coalesce(list(label ORDER BY n DESC, label)[:3], [])
        FROM (SELECT country_code AS label, count(*) AS n FROM board_silver_load
              WHERE primary_technology = b.primary_technology GROUP BY 1) counted) AS top_countries
FROM board_silver_load b GROUP BY primary_technology ORDER BY job_count DESC, primary_technology LIMIT 20
