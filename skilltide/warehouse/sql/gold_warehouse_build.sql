-- uses: gold_dim_calendar country_members company_members role_members gold_fact_tech_activity
SELECT 'dim_calendar' AS table_name, count(*) AS row_count FROM gold_dim_calendar
UNION ALL SELECT 'dim_country', count(*) FROM country_members
UNION ALL SELECT 'dim_technology', count(*) FROM technology_members
UNION ALL SELECT 'dim_company', count(*) FROM company_members
UNION ALL SELECT 'dim_job_role', count(*) FROM role_members
UNION ALL SELECT 'dim_data_source', 5
UNION ALL SELECT 'fact_tech_activity', count(*) FROM gold_fact_tech_activity
UNION ALL SELECT 'fact_job_details', count(*) FROM job_facts
UNION ALL SELECT 'bridge_job_technologies', count(*) FROM gold_bridge_job_technologies
