-- uses: trends_silver_load
WITH pairs AS (
    SELECT country_code, keyword, sum(search_frequency) AS total, count(*) AS points
    FROM trends_silver_load GROUP BY ALL
)
SELECT country_code, count(*) AS unique_keywords, sum(total) / sum(points) AS avg_search_frequency,
       first(keyword ORDER BY total / points DESC, keyword) AS most_searched_keyword,
       list(keyword ORDER BY total / points DESC, keyword)[:5] AS trending_keywords
FROM pairs GROUP BY country_code ORDER BY avg_search_frequency DESC, country_code LIMIT 10
