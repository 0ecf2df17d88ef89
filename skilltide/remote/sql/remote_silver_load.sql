-- uses: standardised_remote_jobs
SELECT * EXCLUDE (response_id, item_no) FROM standardised_remote_jobs WHERE response_id IS NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY processed_date DESC) = 1
