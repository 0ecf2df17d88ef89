-- uses: trends_silver_load
SELECT count(*) AS total_records, count(DISTINCT keyword) AS unique_keywords,
       count(DISTINCT country_code) AS countries_covered,
       coalesce(avg(search_frequency), 0) AS avg_search_frequency,
       coalesce(max(search_frequency), 0) AS max_search_frequency,
       coalesce(min(search_frequency), 0) AS min_search_frequency,
       min(point_date) AS earliest_date, max(point_date) AS latest_date
FROM trends_silver_load
