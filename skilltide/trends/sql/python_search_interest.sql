-- uses: trends_silver_load
SELECT 'day' AS grain, strftime(point_date, '%Y-%m-%d') AS period_label, country_code,
       avg(search_frequency) AS avg_search_frequency, count(DISTINCT country_code) AS countries_tracked
FROM trends_silver_load WHERE keyword = 'python' GROUP BY ALL
UNION ALL
SELECT 'month', strftime(point_date, '%Y-%m'), 'all', avg(search_frequency), count(DISTINCT country_code)
FROM trends_silver_load WHERE keyword = 'python' GROUP BY ALL
