"""Explicit schemas for all input tables. Schemas are never inferred from files."""

# Records ingested by collection runs, not yet cleaned.
BRONZE_SCHEMAS = {
    "trend_points": """
        keyword string, country string, point_date date, search_frequency int, is_partial boolean,
        collected_at timestamp""",
    "salary_history": "keyword string, country string, point_date date, average_salary double",
    "salary_histograms": """
        keyword string, country string, point_date date, salary_range string, job_count double""",
    "repo_snapshots": """
        repo_id bigint, repo_name string, technology string, search_type string, stars_count bigint,
        forks_count bigint, watchers_count bigint, open_issues_count bigint, created_at timestamp,
        collected_at string""",
    "survey_answers": """
        survey_year int, country string, age string, developer_type string, education_level string,
        salary_usd string, languages_worked string, languages_want string, databases_worked string,
        platforms_worked string, webframes_worked string, tools_tech_worked string, main_branch string,
        collected_at timestamp""",
    "board_postings": """
        url string, job_title string, company string, job_location string, technologies string,
        job_type string, category string, scraped_at timestamp""",
    "remote_postings": """
        job_id bigint, job_title string, company_name string, company_logo string, job_geo string,
        job_level string, job_type string, pub_date string, job_excerpt string, url string,
        job_tags array<string>, job_industry string, annual_salary_min string, annual_salary_max string,
        salary_currency string, fetched_at timestamp""",
}

# Raw downloads awaiting ingestion.
DOWNLOAD_SCHEMAS = {
    "api_responses": """
        response_id bigint, run_id bigint, endpoint string, subject string, country string, page_no int,
        fetched_at timestamp, http_status int, content_type string, payload string""",
    "board_pages": """
        page_id bigint, crawl_id bigint, url string, fetched_at timestamp, http_status int, html string""",
    "survey_csv_records": """
        file_id bigint, record_no bigint, survey_year int, collected_at timestamp, record_text string""",
}

# Job configuration and run metadata.
CONTROL_SCHEMAS = {
    "cleaning_rules": "rule_no bigint, rule_set string, term string, mapped_to string",
    "run_logs": """
        log_id bigint, script_name string, input_lines bigint, output_lines bigint,
        start_datetime timestamp, end_datetime timestamp, execution_time_seconds double, run_status string,
        error_message string, input_source string, output_destination string, created_at timestamp""",
}

# A gazetteer, and the free-text locations of job adverts that have no other attributes.
PLACE_SCHEMAS = {
    "place_names": "place_id bigint, place_name string, place_kind string, country_code string",
    "advert_locations": "advert_id bigint, job_location string",
}

INPUT_SCHEMAS = BRONZE_SCHEMAS | DOWNLOAD_SCHEMAS | CONTROL_SCHEMAS | PLACE_SCHEMAS
