-- uses: rule_sets located_postings
WITH dictionaries AS (
    SELECT string_agg(regexp_escape(term), '|') FILTER (rule_set = 'company_suffix') AS suffixes,
           map_from_entries(list((term, mapped_to)) FILTER (rule_set = 'tech_alias')) AS aliases,
           map_from_entries(list((term, mapped_to)) FILTER (rule_set = 'board_job_type')) AS job_types,
           list(term ORDER BY rule_no) FILTER (rule_set = 'tech_priority') AS preferred
    FROM rule_sets
), employers AS (
    SELECT company, regexp_replace(
        trim(company, blanks), '(?i)[' || blanks || ']+(' || suffixes || ')\.?$', '') AS without_suffix
    FROM (SELECT DISTINCT company, blanks FROM located_postings), dictionaries
), tidied AS (
    SELECT url, coalesce(trim(job_title, blanks), 'unknown') AS title, job_location, country_code, scraped_at,
           coalesce(without_suffix, 'unknown') AS employer,
           [lower(trim(item, blanks)) FOR item IN string_split(coalesce(technologies, ''), ',')] AS written,
           [coalesce(aliases[item], item) FOR item IN written IF item <> ''] AS mapped,
           [item FOR item, place IN mapped IF list_position(mapped, item) = place] AS names,
           [item FOR item IN preferred IF list_contains(names, item)] AS languages,
           coalesce(job_types[lower(trim(job_type, blanks))], lower(trim(job_type, blanks)), 'mid_level') AS kind,
           coalesce(replace(lower(trim(category, blanks)), ' ', '_'), 'unknown') AS category
    FROM located_postings LEFT JOIN employers USING (company), dictionaries
)
SELECT url, title AS job_title,
       coalesce((SELECT arg_max(mapped_to, rule_no) FROM rule_sets
                 WHERE rule_set = 'title_category' AND regexp_matches(title, term, 'i')), title) AS job_title_category,
       employer AS company, job_location, country_code, nullif(array_to_string(names, ','), '') AS technologies,
       coalesce(languages[1], names[1], 'unknown') AS primary_technology, len(names)::INTEGER AS tech_count,
       kind AS job_type, category, scraped_at AS processed_at,
       100 - if(title = 'unknown', 20, 0) - if(employer = 'unknown', 15, 0) - if(country_code = 'unknown', 10, 0)
           - if(len(names) = 0, 25, 0) AS data_quality_score
FROM tidied
