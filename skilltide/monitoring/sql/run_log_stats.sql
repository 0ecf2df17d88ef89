WITH ended AS (
    SELECT unnest(['script', 'overall']) AS section, * REPLACE (unnest([script_name, 'all']) AS script_name)
    FROM run_logs WHERE run_status <> 'RUNNING'
)
SELECT section, script_name, count(*) AS total_executions,
       count(*) FILTER (run_status = 'SUCCESS') AS successful_executions,
       count(*) FILTER (run_status = 'ERROR') AS failed_executions,
       avg(execution_time_seconds) FILTER (NOT isnan(execution_time_seconds)) AS avg_execution_time,
       sum(input_lines)::BIGINT AS total_input_lines, sum(output_lines)::BIGINT AS total_output_lines,
       avg(input_lines) AS avg_input_lines, avg(output_lines) AS avg_output_lines
FROM ended GROUP BY ALL
