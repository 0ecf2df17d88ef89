-- uses: board_silver_load
SELECT count(*) AS total_jobs, avg(data_quality_score) AS avg_quality_score,
       max(data_quality_score) AS max_quality_score, min(data_quality_score) AS min_quality_score,
       avg(tech_count) AS avg_tech_count, max(tech_count) AS max_tech_count,
       count(DISTINCT country_code) AS unique_countries, count(DISTINCT lower(company)) AS unique_companies,
       count(DISTINCT primary_technology) AS unique_technologies, count(DISTINCT category) AS unique_categories,
       (SELECT coalesce(list(counted ORDER BY jobs DESC, label), [])
        FROM (SELECT job_type AS label, count(*) AS jobs FROM board_silver_load
              GROUP BY 1) counted) AS job_type_distribution,
       (SELECT coalesce(list(counted ORDER BY jobs DESC, label)[:10], [])
        FROM (SELECT country_code AS label, count(*) AS jobs FROM board_silver_load
              GROUP BY 1) counted) AS top_countries
FROM board_silver_load
