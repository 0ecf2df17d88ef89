-- uses: trends_silver_load salary_silver_load repos_silver_load survey_silver_load board_silver_load
SELECT date_key, day(date_key)::INTEGER AS cal_day, month(date_key)::INTEGER AS cal_month,
       quarter(date_key)::INTEGER AS cal_quarter, year(date_key)::INTEGER AS cal_year,
       dayofweek(date_key)::INTEGER + 1 AS day_of_week, strftime(date_key, '%U')::INTEGER AS week_of_year,
       isodow(date_key) >= 6 AS is_weekend
FROM (
    SELECT point_date AS date_key FROM trends_silver_load
    UNION SELECT point_date FROM salary_silver_load
    UNION SELECT processed_at::DATE FROM repos_silver_load
    UNION SELECT processed_at::DATE FROM survey_silver_load
    UNION SELECT processed_at::DATE FROM board_silver_load
)
