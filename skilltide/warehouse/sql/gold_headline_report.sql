-- uses: gold_fact_tech_activity country_members
WITH amounts AS (
    SELECT 'technology' AS section, technology_key AS key, technology_name AS label,
           sum(search_volume + stars_count)::BIGINT AS amount
    FROM gold_fact_tech_activity JOIN technology_members USING (technology_key) GROUP BY ALL
    UNION ALL
    SELECT 'country', country_code, country_name, count(*)
    FROM job_facts JOIN country_members USING (country_code) GROUP BY ALL
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY amount DESC, key)::INTEGER AS rank_no, label, amount
FROM amounts WHERE amount > 0 QUALIFY rank_no <= 5
