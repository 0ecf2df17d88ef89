-- uses: board_silver_load
SELECT lower(company) AS company_key, min(company) AS company_name, 'Technology' AS sector
FROM board_silver_load WHERE company <> '' GROUP BY company_key
