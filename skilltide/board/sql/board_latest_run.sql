SELECT * FROM board_postings QUALIFY rank() OVER (ORDER BY strftime(scraped_at, '%Y-%m') DESC) = 1
