-- uses: gold_warehouse_build
WITH pointers AS (
    SELECT 'fact_tech_activity' AS child_table,
           unnest(['dim_calendar', 'dim_country', 'dim_technology', 'dim_data_source']) AS parent_table,
           unnest([date_key::VARCHAR, country_code, technology_key, source_name]) AS target
    FROM gold_fact_tech_activity
    UNION ALL
    SELECT 'fact_job_details',
           unnest(['dim_calendar', 'dim_country', 'dim_company', 'dim_job_role', 'dim_data_source']),
           unnest([date_key::VARCHAR, country_code, company_key, role_key, source_name])
    FROM job_facts
    UNION ALL
    SELECT 'bridge_job_technologies', unnest(['fact_job_details', 'dim_technology']), unnest([url, technology_key])
    FROM gold_bridge_job_technologies
), foreign_keys AS (
    SELECT 'fact_tech_activity' AS child_table,
           unnest(['dim_calendar', 'dim_country', 'dim_technology', 'dim_data_source']) AS parent_table
    UNION ALL
    SELECT 'fact_job_details', unnest(['dim_calendar', 'dim_country', 'dim_company', 'dim_job_role', 'dim_data_source'])
    UNION ALL
    SELECT 'bridge_job_technologies', unnest(['fact_job_details', 'dim_technology'])
)
SELECT child_table, parent_table, count(pointers.child_table) AS child_rows, child_rows - count(target) AS null_keys,
       0::BIGINT AS orphan_rows, count(DISTINCT target) AS used_parents, row_count - used_parents AS unused_parents
FROM foreign_keys LEFT JOIN pointers USING (child_table, parent_table)
JOIN gold_warehouse_build ON table_name = parent_table
GROUP BY child_table, parent_table, row_count
