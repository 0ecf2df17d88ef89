SELECT keyword, country, point_date, search_frequency, is_partial, collected_at,
       year(point_date)::INTEGER AS point_year, month(point_date)::INTEGER AS point_month,
       day(point_date)::INTEGER AS point_day
FROM trend_points
WHERE keyword IS NOT NULL AND country IS NOT NULL AND point_date IS NOT NULL
