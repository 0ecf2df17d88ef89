-- uses: trends_silver_load
SELECT point_date, keyword, country_code, search_frequency,
       CASE WHEN search_frequency >= 80 THEN 'viral' WHEN search_frequency >= 50 THEN 'high'
            WHEN search_frequency >= 20 THEN 'medium' WHEN search_frequency > 0 THEN 'low'
            ELSE 'minimal' END AS popularity_level,
       'high' AS quality_level
FROM trends_silver_load
WHERE country_code = 'DE' AND point_date BETWEEN DATE '2022-04-01' AND DATE '2024-09-30'
  AND search_frequency BETWEEN 0 AND 100
