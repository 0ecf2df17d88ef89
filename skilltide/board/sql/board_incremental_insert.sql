-- uses: cleaned_scrapes
SELECT url, job_title, company, country_code, primary_technology, job_type, processed_at, data_quality_score,
       CASE WHEN processed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 3
            WHEN processed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 1 ELSE 2 END AS load_no
FROM cleaned_scrapes QUALIFY row_number() OVER (PARTITION BY url ORDER BY load_no, processed_at) = 1
