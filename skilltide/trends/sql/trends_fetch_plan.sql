-- uses: trends_silver_load
WITH wanted AS (
    SELECT month::DATE AS range_start, least(last_day(month), DATE '2024-12-15') AS range_end, keyword, country_code
    FROM generate_series(DATE '2022-01-01', DATE '2024-12-15', INTERVAL 1 MONTH) months(month),
         (SELECT DISTINCT keyword FROM trends_silver_load),
         (SELECT DISTINCT country_code FROM trends_silver_load)
)
SELECT range_start, range_end, w.keyword, w.country_code, count(DISTINCT point_date)::INTEGER AS days_stored,
       (range_end - range_start + 1 - days_stored)::INTEGER AS days_missing
FROM wanted w
LEFT JOIN trends_silver_load t
  ON t.keyword = w.keyword AND t.country_code = w.country_code AND point_date BETWEEN range_start AND range_end
GROUP BY 1, 2, 3, 4
