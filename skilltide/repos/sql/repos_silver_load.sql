-- uses: white_space timed_snapshots
WITH latest AS (
    SELECT * FROM timed_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY repo_id
        ORDER BY collected DESC, repo_name DESC, technology DESC, search_type DESC, stars_count DESC,
                 forks_count DESC, watchers_count DESC, open_issues_count DESC, created_at DESC) = 1
), cleaned AS (
    SELECT repo_id,
           coalesce(regexp_replace(lower(repo_name), '[^\pL\pN_.-]', '', 'g'), 'unknown') AS repo_name,
           coalesce(lower(trim(technology, blanks)), 'unknown') AS technology,
           coalesce(search_type, 'unknown') AS search_type,
           if(stars_count > 0, stars_count, 0) AS stars_count,
           if(forks_count > 0, forks_count, 0) AS forks_count,
           if(watchers_count > 0, watchers_count, 0) AS watchers_count,
           if(open_issues_count > 0, open_issues_count, 0) AS open_issues_count,
           coalesce(created_at, TIMESTAMPTZ '2008-01-01 00:00:00+00') AS created_at, collected AS collected_at
    FROM latest, white_space
)
SELECT *,
       greatest(0, (epoch_us(TIMESTAMP '2025-01-01') - epoch_us(created_at)) // 86400000000)::INTEGER
           AS days_since_creation,
       stars_count + 2 * forks_count + watchers_count / 2 AS popularity_score,
       greatest(0, popularity_score - 0.05 * greatest(0, days_since_creation - 365)) AS activity_score,
       if(activity_score > 1000, 'high', if(activity_score > 100, 'medium', 'low')) AS activity_level,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS processed_at,
       100 - if(days_since_creation > 3650, 10, 0) - if(popularity_score = 0, 20, 0)
           - if(regexp_matches(repo_name, 'test|tmp|temp'), 15, 0) AS data_quality_score
FROM cleaned
