-- uses: parsed_responses
WITH usable AS (
    SELECT run_id, subject, endpoint, body FROM parsed_responses
    WHERE http_status = 200 AND json_type(body) = if(endpoint = 'repo_info', 'OBJECT', 'ARRAY')
    QUALIFY row_number() OVER (PARTITION BY run_id, subject, endpoint ORDER BY response_id DESC) = 1
)
SELECT run_id, subject AS repo_path,
       coalesce(list_sum((commits.body ->> '$[*].total')::BIGINT[]), 0)::BIGINT AS commit_activity_last_year,
       coalesce(json_array_length(people.body), 0)::INTEGER AS contributors_count,
       coalesce((info.body ->> 'has_wiki')::BOOLEAN, false) AS has_wiki,
       coalesce((info.body ->> 'has_pages')::BOOLEAN, false) AS has_pages,
       coalesce((info.body ->> 'archived')::BOOLEAN, false) AS archived,
       coalesce((info.body ->> 'disabled')::BOOLEAN, false) AS disabled
FROM (FROM usable WHERE endpoint = 'repo_info') info
LEFT JOIN (FROM usable WHERE endpoint = 'repo_commits') commits USING (run_id, subject)
LEFT JOIN (FROM usable WHERE endpoint = 'repo_contributors') people USING (run_id, subject)
