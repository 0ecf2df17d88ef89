-- uses: salary_silver_load
WITH labelled AS (
    SELECT unnest(['overall', 'title', 'country']) AS section, unnest(['all', job_title, country_code]) AS label,
           average_salary
    FROM salary_silver_load
), figures AS (
    SELECT section, label, count(*) AS record_count,
           sum((100 * average_salary)::BIGINT) / (100 * count(average_salary)) AS avg_salary,
           min(average_salary) AS min_salary, max(average_salary) AS max_salary
    FROM labelled GROUP BY section, label
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY avg_salary DESC, label)::INTEGER AS rank_no,
       label, record_count, avg_salary, min_salary, max_salary, min_salary || ' - ' || max_salary AS salary_range
FROM figures QUALIFY rank_no <= 10
