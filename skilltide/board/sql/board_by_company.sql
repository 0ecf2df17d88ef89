-- uses: board_silver_load
WITH adverts AS (SELECT * REPLACE (lower(company) AS company) FROM board_silver_load)
SELECT company, count(*) AS job_count, avg(data_quality_score) AS avg_quality_score,
       count(DISTINCT primary_technology) AS technology_count, count(DISTINCT country_code) AS country_count,
       (SELECT coalesce(list(label ORDER BY n DESC, label), [])
        FROM (SELECT primary_technology AS label, count(*) AS n FROM adverts
              WHERE company = a.company GROUP BY 1) counted) AS technologies_used,
       list_sort(list(DISTINCT country_code)) AS countries,
       (SELECT coalesce(list(label ORDER BY n DESC, label), [])
        FROM (SELECT job_type AS label, count(*) AS n FROM adverts
              WHERE company = a.company GROUP BY 1) counted) AS job_types
FROM adverts a GROUP BY company ORDER BY job_count DESC, company LIMIT 20
