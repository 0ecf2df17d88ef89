-- uses: folded_responses folded_mentions
SELECT salary_range, count(*) AS response_count, 100 * count(*) / sum(count(*)) OVER () AS percentage,
       coalesce(avg(len(string_split(technologies_used, ';'))), 0) AS avg_technologies_count,
       (SELECT coalesce(list(label ORDER BY n DESC, label)[:5], [])
        FROM (SELECT technology AS label, count(*) AS n FROM folded_mentions
              WHERE salary_range = r.salary_range GROUP BY 1) counted) AS top_technologies,
       coalesce(list_sort(list(DISTINCT primary_role) FILTER (primary_role <> ''))[:5], []) AS role_names
FROM folded_responses r GROUP BY salary_range
