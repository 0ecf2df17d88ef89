-- uses: salary_dispersion_load
WITH buckets AS (
    SELECT job_title, country_code, point_date, TRY_CAST(salary_range AS BIGINT) AS bound, max(job_count) AS jobs
    FROM salary_dispersion_load
    WHERE regexp_full_match(salary_range, '[0-9]{1,18}') AND isfinite(job_count) AND job_count >= 0
    GROUP BY 1, 2, 3, 4
    QUALIFY point_date IS NOT DISTINCT FROM max(point_date) OVER (PARTITION BY job_title, country_code)
), summed AS (
    SELECT *, sum(jobs) OVER (series ORDER BY bound) AS so_far, sum(jobs) OVER series AS total
    FROM buckets WINDOW series AS (PARTITION BY job_title, country_code)
)
SELECT job_title, country_code, point_date AS snapshot_date, count(*) AS bucket_count, sum(jobs) AS total_jobs,
       min(bound) FILTER (total > 0 AND so_far >= total / 4) AS q1_bound,
       min(bound) FILTER (total > 0 AND so_far >= total / 2) AS median_bound,
       min(bound) FILTER (total > 0 AND so_far >= 3 * total / 4) AS q3_bound,
       first(bound ORDER BY jobs DESC, bound) FILTER (total > 0) AS peak_bound
FROM summed GROUP BY 1, 2, 3
