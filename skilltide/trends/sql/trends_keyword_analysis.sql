-- uses: trends_silver_load
WITH peaked AS (
    SELECT *, first(point_date) OVER (PARTITION BY keyword ORDER BY search_frequency DESC, point_date) AS peak_date
    FROM trends_silver_load
), keywords AS (
    SELECT keyword, avg(search_frequency) AS avg_search_frequency, count(*) AS total_data_points,
           count(DISTINCT country_code) AS countries_tracked, max(search_frequency) AS peak_frequency, peak_date,
           -- Both means, brought to a common denominator.
           sum(search_frequency) FILTER (point_date >= peak_date) * count_if(point_date < peak_date) AS recent,
           sum(search_frequency) FILTER (point_date < peak_date) * count_if(point_date >= peak_date) AS older
    FROM peaked GROUP BY keyword, peak_date
)
SELECT * EXCLUDE (recent, older),
       CASE WHEN coalesce(recent, 0) = 0 OR coalesce(older, 0) = 0 THEN 'unknown'
            WHEN 10 * recent > 11 * older THEN 'growing'
            WHEN 10 * recent < 9 * older THEN 'declining'
            ELSE 'stable' END AS trend_direction
FROM keywords ORDER BY avg_search_frequency DESC, keyword LIMIT 20
