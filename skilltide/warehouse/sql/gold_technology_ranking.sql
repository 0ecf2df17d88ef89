-- uses: gold_fact_tech_activity
SELECT row_number() OVER (ORDER BY sum(job_count) DESC, technology_key)::INTEGER AS popularity_rank,
       technology_name, technology_type, sum(job_count)::BIGINT AS total_jobs,
       sum(stars_count)::BIGINT AS total_stars, sum(search_volume)::BIGINT AS total_search_volume,
       avg(popularity_score) AS avg_popularity_score, count(DISTINCT country_code) AS countries_count
FROM gold_fact_tech_activity JOIN technology_members USING (technology_key)
GROUP BY technology_key, technology_name, technology_type HAVING total_jobs > 0 QUALIFY popularity_rank <= 20
