SELECT row_number() OVER (ORDER BY created_at DESC, log_id DESC)::INTEGER AS rank_no, log_id, script_name,
       run_status, input_lines, output_lines, start_datetime, end_datetime, execution_time_seconds,
       error_message, input_source, output_destination, created_at
FROM run_logs QUALIFY rank_no <= 100
