-- uses: folded_responses folded_mentions
SELECT country, count(*) AS response_count, sum((100 * salary_usd)::BIGINT) / (100 * count(salary_usd)) AS avg_salary,
       (SELECT coalesce(list(label ORDER BY n DESC, label)[:5], [])
        FROM (SELECT technology AS label, count(*) AS n FROM folded_mentions
              WHERE country = r.country GROUP BY 1) counted) AS top_technologies,
       coalesce(list_sort(list(DISTINCT primary_role) FILTER (primary_role <> ''))[:5], []) AS role_names,
       coalesce(list_sort(list(DISTINCT primary_language) FILTER (primary_language <> ''))[:5], []) AS languages
FROM folded_responses r GROUP BY country ORDER BY response_count DESC, country LIMIT 20
