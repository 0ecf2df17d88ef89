-- uses: gold_fact_tech_activity
SELECT grouping(country_code, technology_key, period_label)::INTEGER AS rollup_level, country_code, technology_key,
       period_label, count(*) AS fact_rows, sum(job_count)::BIGINT AS job_count,
       sum(stars_count)::BIGINT AS stars_count, sum(search_volume)::BIGINT AS search_volume
FROM (SELECT *, strftime(date_key, '%Y-%m') AS period_label FROM gold_fact_tech_activity)
GROUP BY CUBE (country_code, technology_key, period_label) HAVING fact_rows > 0
