-- uses: cleaned_scrapes
SELECT * FROM cleaned_scrapes QUALIFY row_number() OVER (PARTITION BY url ORDER BY processed_at) = 1
