-- uses: white_space
SELECT * FROM (
    SELECT point_date, lower(trim(keyword, blanks)) AS keyword, upper(trim(country, blanks)) AS country_code,
           search_frequency, collected_at
    FROM trend_points, white_space
)
WHERE keyword <> '' AND country_code <> '' AND point_date IS NOT NULL AND search_frequency IS NOT NULL
