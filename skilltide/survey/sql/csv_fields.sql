SELECT *, [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
           FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM survey_csv_records
