-- uses: csv_fields survey_header_coverage
WITH cells AS (
    SELECT r.file_id, r.record_no, r.survey_year, r.collected_at, field_name, r.fields[source_position] AS text
    FROM csv_fields r
    JOIN csv_fields header ON header.file_id = r.file_id AND header.record_no = 0
    JOIN survey_header_coverage coverage ON coverage.file_id = r.file_id
    WHERE r.record_no > 0 AND r.record_text <> '' AND len(r.fields) <= len(header.fields)
), records AS (
    SELECT file_id, record_no, survey_year, collected_at, map_from_entries(list(
        (field_name, if(text IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, text))
    )) AS answer
    FROM cells GROUP BY ALL
)
SELECT file_id, record_no, survey_year, answer['country'] AS country, answer['age'] AS age,
       answer['developer_type'] AS developer_type, answer['education_level'] AS education_level,
       answer['salary_usd'] AS salary_usd, answer['languages_worked'] AS languages_worked,
       answer['languages_want'] AS languages_want, answer['databases_worked'] AS databases_worked,
       answer['platforms_worked'] AS platforms_worked, answer['webframes_worked'] AS webframes_worked,
       answer['tools_tech_worked'] AS tools_tech_worked, answer['main_branch'] AS main_branch, collected_at
FROM records
