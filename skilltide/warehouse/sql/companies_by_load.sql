-- uses: board_silver_load
SELECT lower(company) AS company_key, company AS company_name,
       if(processed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00', 1, 2) AS load_no
FROM board_silver_load WHERE company <> ''
QUALIFY row_number() OVER (PARTITION BY company_key ORDER BY load_no, company) = 1
