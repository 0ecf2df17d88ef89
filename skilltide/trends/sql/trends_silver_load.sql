-- uses: usable_trend_points
SELECT DISTINCT point_date, keyword, country_code, search_frequency,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS processed_at, 90 AS data_quality_score
FROM usable_trend_points
