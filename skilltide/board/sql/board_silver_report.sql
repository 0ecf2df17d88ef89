-- uses: board_silver_load
WITH counted AS (
    SELECT aspect, {'label': label, 'jobs': count(*)} AS entry
    FROM (
        SELECT unnest(['country', 'technology', 'type', 'quality']) AS aspect,
               unnest([country_code, primary_technology, job_type,
                       if(data_quality_score >= 80, 'high', if(data_quality_score >= 60, 'medium', 'low'))]) AS label
        FROM board_silver_load
    )
    GROUP BY aspect, label
), lists AS (
    SELECT aspect, list(entry ORDER BY entry.jobs DESC, entry.label)[:10] AS entries FROM counted GROUP BY aspect
)
SELECT count(*) AS total_jobs,
       coalesce((SELECT entries FROM lists WHERE aspect = 'country'), []) AS top_countries,
       coalesce((SELECT entries FROM lists WHERE aspect = 'technology'), []) AS top_technologies,
       coalesce((SELECT entries FROM lists WHERE aspect = 'type'), []) AS job_types,
       coalesce((SELECT entries FROM lists WHERE aspect = 'quality'), []) AS quality_levels
FROM board_silver_load
