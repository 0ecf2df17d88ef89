-- uses: parsed_responses salary_response_triage
WITH entries AS (
    SELECT r.*, entry.key, try_cast(entry.value ->> '$' AS DOUBLE) AS number
    FROM parsed_responses r,
         json_each(body -> if(endpoint = 'salary_history', '$.month', '$.histogram')) entry
    WHERE response_id IN (SELECT response_id FROM salary_response_triage WHERE verdict = 'accepted')
      AND entry.fullkey LIKE '$.%'
)
SELECT * FROM entries
WHERE isfinite(number)
  AND (endpoint = 'salary_histogram' OR regexp_full_match(key, '\d{4}-(0[1-9]|1[0-2])') AND key >= '0001')
QUALIFY rank() OVER (PARTITION BY endpoint, subject, country ORDER BY fetched_at DESC, response_id DESC) = 1
