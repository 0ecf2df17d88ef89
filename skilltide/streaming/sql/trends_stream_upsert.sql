-- uses: usable_trend_points
SELECT * FROM usable_trend_points
QUALIFY row_number() OVER (
    PARTITION BY point_date, keyword, country_code ORDER BY collected_at DESC, search_frequency DESC) = 1
