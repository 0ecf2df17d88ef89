-- uses: repo_search_ingest
SELECT technology, count(*) AS row_count FROM repo_search_ingest GROUP BY technology
