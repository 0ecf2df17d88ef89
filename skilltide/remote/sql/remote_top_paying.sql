-- uses: folded_jobs
WITH labelled AS (
    SELECT *, unnest(['overall', 'title', 'country']) AS section, unnest(['all', job_title, country_code]) AS label
    FROM folded_jobs WHERE has_salary_info
)
SELECT section,
       row_number() OVER (
           PARTITION BY section ORDER BY avg(salary_avg) DESC NULLS LAST, label NULLS FIRST)::INTEGER AS rank_no,
       label, count(*) AS job_count, avg(salary_avg) AS avg_salary, min(salary_min) AS min_salary,
       max(salary_max) AS max_salary
FROM labelled GROUP BY section, label QUALIFY rank_no <= 10
