-- uses: parsed_responses
SELECT response_id, endpoint, subject, country,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN content_type ILIKE '%html%' THEN 'html'
            WHEN body IS NULL THEN 'bad_json'
            WHEN (body ->> '$.exception') = 'UNSUPPORTED_COUNTRY' THEN 'unsupported_country'
            WHEN json_exists(body, '$.exception') THEN 'api_error'
            WHEN json_type(body, '$.__CLASS__') = 'VARCHAR'
                 AND contains(body ->> '$.__CLASS__',
                              if(endpoint = 'salary_history', 'HistoricalSalary', 'SalaryHistogram'))
                THEN 'accepted'
            ELSE 'unexpected_format' END AS verdict
FROM parsed_responses WHERE endpoint IN ('salary_history', 'salary_histogram')
