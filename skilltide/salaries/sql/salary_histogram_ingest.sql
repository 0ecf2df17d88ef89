-- uses: last_salary_entries
SELECT subject AS keyword, country, key AS salary_range, number AS job_count,
       fetched_at::DATE AS point_date,
       year(point_date)::INTEGER AS point_year, month(point_date)::INTEGER AS point_month, response_id
FROM last_salary_entries WHERE endpoint = 'salary_histogram'
