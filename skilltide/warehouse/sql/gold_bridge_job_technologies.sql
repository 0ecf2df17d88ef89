-- uses: board_silver_load technology_members
SELECT url, technology_key, technology_name, technology_type, true AS is_primary
FROM board_silver_load JOIN technology_members ON technology_key = lower(primary_technology)
