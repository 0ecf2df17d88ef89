-- uses: folded_responses folded_mentions
SELECT primary_role, count(*) AS response_count,
       sum((100 * salary_usd)::BIGINT) / (100 * count(salary_usd)) AS avg_salary,
       list(salary_usd ORDER BY salary_usd)[count(salary_usd) // 2 + 1] AS median_salary,
       (SELECT coalesce(list(label ORDER BY n DESC, label)[:5], [])
        FROM (SELECT technology AS label, count(*) AS n FROM folded_mentions
              WHERE primary_role = r.primary_role GROUP BY 1) counted) AS top_technologies,
       coalesce(list_sort(list(DISTINCT country) FILTER (country <> ''))[:5], []) AS countries
FROM folded_responses r GROUP BY primary_role ORDER BY response_count DESC, primary_role LIMIT 20
