-- uses: standardised_remote_jobs
SELECT job_id, job_title, company_name, country_code, job_level_standardized, job_type_standardized, salary_avg,
       has_salary_info, tags_count, processed_date
FROM standardised_remote_jobs WHERE response_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY processed_date DESC, response_id DESC, item_no DESC) = 1
