-- uses: located_postings
SELECT scraped_at::DATE AS scrape_date, country_code, count(DISTINCT url) AS job_count
FROM located_postings GROUP BY ALL
