-- uses: gold_fact_tech_activity country_members
SELECT row_number() OVER (
           ORDER BY date_key DESC, popularity_score DESC, search_volume DESC, technology_key, country_code
       ) AS list_position,
       date_key, country_code, country_name, technology_name, technology_type, source_name, job_count,
       stars_count, search_volume, popularity_score, count(*) OVER () AS total_matches
FROM gold_fact_tech_activity
JOIN technology_members USING (technology_key) LEFT JOIN country_members USING (country_code)
WHERE year(date_key) = 2024 AND technology_type ILIKE 'LANGUAGE' AND source_name ILIKE '%Trend%'
  AND search_volume >= 10
QUALIFY list_position <= 100
