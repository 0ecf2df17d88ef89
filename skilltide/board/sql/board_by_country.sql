-- uses: board_silver_load
SELECT country_code, count(*) AS job_count, avg(data_quality_score) AS avg_quality_score,
       count(DISTINCT lower(company)) AS company_count, avg(tech_count) AS avg_tech_count,
       (SELECT primary_technology FROM board_silver_load WHERE country_code = b.country_code
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_technology,
       (SELECT job_type FROM board_silver_load WHERE country_code = b.country_code
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_job_type,
       (SELECT coalesce(list(counted ORDER BY jobs DESC, label)[:5], [])
        FROM (SELECT primary_technology AS label, count(*) AS jobs FROM board_silver_load
              WHERE country_code = b.country_code GROUP BY 1) counted) AS technology_distribution
FROM board_silver_load b GROUP BY country_code ORDER BY job_count DESC, country_code LIMIT 20
