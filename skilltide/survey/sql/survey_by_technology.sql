-- uses: survey_silver_load
WITH mentions AS (
    SELECT *, unnest(string_split(technologies_used, ';')) AS technology FROM survey_silver_load
), totals AS (
    SELECT count(technologies_used) AS total_responses FROM survey_silver_load
)
SELECT technology, count(*) AS usage_count, 100 * count(*) / total_responses AS percentage,
       sum((100 * salary_usd)::BIGINT) / (100 * count(salary_usd)) AS avg_salary,
       (SELECT coalesce(list(label ORDER BY n DESC, label)[:3], [])
        FROM (SELECT primary_role AS label, count(*) AS n FROM mentions
              WHERE technology = m.technology AND primary_role <> '' GROUP BY 1) counted) AS top_roles,
       (SELECT coalesce(list(label ORDER BY n DESC, label)[:3], [])
        FROM (SELECT country AS label, count(*) AS n FROM mentions
              WHERE technology = m.technology AND country <> '' GROUP BY 1) counted) AS top_countries,
       total_responses, count(*) OVER () AS total_technologies
FROM mentions m, totals GROUP BY technology, total_responses ORDER BY usage_count DESC, technology LIMIT 30
