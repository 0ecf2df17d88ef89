-- uses: board_silver_load remote_silver_load
WITH jobs AS (
    SELECT 'board ' || url AS job, string_split(technologies, ',') AS names FROM board_silver_load
    UNION ALL SELECT 'remote ' || job_id, job_tags FROM remote_silver_load
), written AS (
    SELECT job, lower(trim(unnest(names), blanks)) AS name FROM jobs, white_space
), mentions AS (
    SELECT *, count(*) OVER (PARTITION BY technology) AS jobs
    FROM (SELECT DISTINCT job, coalesce(mapped_to, name) AS technology
          FROM written LEFT JOIN rule_sets ON rule_set = 'tech_alias' AND term = name)
    WHERE technology NOT IN ('', 'unknown')
)
SELECT a.technology AS technology_a, b.technology AS technology_b, count(*) AS pair_jobs,
       a.jobs AS jobs_a, b.jobs AS jobs_b,
       count(*) * (SELECT count(DISTINCT job) FROM mentions) / (a.jobs * b.jobs) AS lift
FROM mentions a JOIN mentions b ON a.job = b.job AND a.technology < b.technology
GROUP BY 1, 2, 4, 5
