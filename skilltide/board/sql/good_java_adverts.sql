-- uses: board_silver_load
SELECT url, row_number() OVER (ORDER BY data_quality_score DESC, processed_at DESC, url) AS list_position,
       (list_position + 99) // 100 AS page_no, job_title, company, country_code, primary_technology, tech_count,
       job_type, processed_at, data_quality_score
FROM board_silver_load
WHERE technologies ILIKE '%JAVA%' AND tech_count BETWEEN 2 AND 10 AND data_quality_score >= 80
