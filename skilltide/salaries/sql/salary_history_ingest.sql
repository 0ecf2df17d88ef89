-- uses: last_salary_entries
SELECT subject AS keyword, country, try_cast(key || '-01' AS DATE) AS point_date, number AS average_salary,
       year(point_date)::INTEGER AS point_year, month(point_date)::INTEGER AS point_month, response_id
FROM last_salary_entries WHERE endpoint = 'salary_history'
