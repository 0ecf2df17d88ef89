-- uses: trends_silver_load
WITH known AS (
    SELECT *, avg(search_frequency) OVER (PARTITION BY keyword) AS avg_popularity,
           CASE WHEN keyword IN ('python', 'javascript', 'java', 'typescript', 'c++', 'c#', 'go', 'rust',
                                 'kotlin', 'swift') THEN 'programming_languages'
                WHEN keyword IN ('react', 'angular', 'vue', 'django', 'spring', 'express', 'laravel')
                    THEN 'frameworks'
                WHEN keyword IN ('mysql', 'postgresql', 'mongodb', 'redis', 'elasticsearch') THEN 'databases'
                WHEN keyword IN ('aws', 'azure', 'gcp', 'docker', 'kubernetes') THEN 'cloud_platforms'
                WHEN keyword IN ('git', 'jenkins', 'terraform', 'ansible') THEN 'tools' END AS category
    FROM trends_silver_load
), keywords AS (
    SELECT keyword, category, avg_popularity,
           coalesce(avg(search_frequency) FILTER (point_date >= DATE '2023-01-01'), 0) AS recent,
           coalesce(nullif(avg(search_frequency) FILTER (point_date < DATE '2023-01-01'), 0), 1) AS older,
           list_sort(list(DISTINCT country_code)) AS countries_interested,
           list_sort(list(DISTINCT point_date) FILTER (search_frequency >= 1.5 * avg_popularity)) AS peaks
    FROM known WHERE category IS NOT NULL GROUP BY ALL
)
SELECT keyword, category, avg_popularity, if(older < 0, 0, 100 * (recent - older) / older) AS growth_rate,
       countries_interested, coalesce(peaks[:3], []) AS peak_periods
FROM keywords ORDER BY avg_popularity DESC, keyword LIMIT 15
