-- uses: parsed_responses
WITH hits AS (
    SELECT run_id, subject, endpoint, fetched_at, entry.value AS item, (item ->> 'id')::BIGINT AS repo_id,
           row_number() OVER (ORDER BY endpoint, page_no NULLS LAST, response_id, entry.key::INTEGER) AS place
    FROM parsed_responses, json_each(body -> '$.items') entry
    WHERE endpoint IN ('repo_search_language', 'repo_search_topic') AND http_status = 200
      AND json_type(body, '$.items') = 'ARRAY' AND json_type(entry.value, '$.id') IN ('BIGINT', 'UBIGINT')
), first_hits AS (
    SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY run_id, subject, repo_id ORDER BY place) = 1
), leading_hits AS (
    SELECT * FROM first_hits QUALIFY row_number() OVER (PARTITION BY run_id, subject ORDER BY place) <= 500
)
SELECT run_id, subject AS technology, repo_id, item ->> 'name' AS repo_name, endpoint[13:] AS search_type,
       coalesce((item ->> 'stargazers_count')::BIGINT, 0) AS stars_count,
       coalesce((item ->> 'forks_count')::BIGINT, 0) AS forks_count,
       coalesce((item ->> 'watchers_count')::BIGINT, 0) AS watchers_count,
       coalesce((item ->> 'open_issues_count')::BIGINT, 0) AS open_issues_count,
       try_cast(item ->> 'created_at' AS TIMESTAMPTZ) AS created_at,
       strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS collected_at,
       coalesce(floor((epoch_us(fetched_at) - epoch_us(created_at)) / 864e8), 365)::INTEGER AS days_since_creation,
       stars_count + 2 * forks_count + watchers_count / 2 AS popularity_score,
       greatest(0, popularity_score - 0.05 * greatest(0, days_since_creation - 365)) AS activity_score,
       if(activity_score > 1000, 'high', if(activity_score > 100, 'medium', 'low')) AS activity_level
FROM leading_hits
