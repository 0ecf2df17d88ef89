-- uses: white_space rule_sets
WITH postings AS (
    SELECT * REPLACE (coalesce(trim(job_location, blanks), 'unknown') AS job_location)
    FROM board_postings, white_space WHERE url IS NOT NULL
)
SELECT *, coalesce(
    (SELECT arg_min(mapped_to, rule_no) FROM rule_sets
     WHERE rule_set = 'board_country' AND contains(lower(job_location), term)),
    (SELECT mapped_to FROM rule_sets
     WHERE rule_set = 'iso_country' AND term = trim(string_split(job_location, ',')[-1], blanks)),
    'unknown') AS country_code
FROM postings
