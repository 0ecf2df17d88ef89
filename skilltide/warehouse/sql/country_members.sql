-- uses: trends_silver_load salary_silver_load board_silver_load
SELECT country_code,
       coalesce(MAP {'FR': 'France', 'DE': 'Germany', 'GB': 'United Kingdom', 'UK': 'United Kingdom',
                     'NL': 'Netherlands', 'ES': 'Spain', 'IT': 'Italy', 'AT': 'Austria'}[country_code],
                country_code) AS country_name,
       'Europe' AS region_name
FROM (
    SELECT country_code FROM trends_silver_load
    UNION SELECT country_code FROM salary_silver_load
    UNION SELECT country_code FROM board_silver_load
)
WHERE country_code NOT IN ('', 'unknown')
