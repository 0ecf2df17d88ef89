-- uses: gold_fact_tech_activity
SELECT date_key, technology_name, sum(job_count)::BIGINT AS job_count, sum(stars_count)::BIGINT AS stars_count,
       sum(search_volume)::BIGINT AS search_volume
FROM gold_fact_tech_activity JOIN technology_members USING (technology_key)
GROUP BY date_key, technology_key, technology_name ORDER BY date_key DESC, technology_key LIMIT 500
