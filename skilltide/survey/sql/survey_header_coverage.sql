-- uses: csv_fields rule_sets
WITH names AS (
    SELECT file_id, unnest(fields) AS name, generate_subscripts(fields, 1)::INTEGER AS position
    FROM csv_fields WHERE record_no = 0
), hits AS (
    SELECT file_id, mapped_to AS field_name, name, position
    FROM names JOIN rule_sets ON rule_set = 'survey_header' AND contains(lower(name), lower(term))
    QUALIFY row_number() OVER (
        PARTITION BY file_id, mapped_to ORDER BY rule_no, name <> term, lower(name) <> lower(term), position) = 1
)
SELECT file_id, field_name, survey_year, name AS source_column, position AS source_position,
       name IS NULL AND field_name IN ('country', 'developer_type', 'languages_worked') AS missing_required,
       100 * avg((name IS NOT NULL)::INTEGER) OVER (PARTITION BY file_id) AS coverage_pct
FROM (
    SELECT DISTINCT file_id, survey_year, mapped_to AS field_name
    FROM csv_fields, rule_sets WHERE record_no = 0 AND rule_set = 'survey_header'
) LEFT JOIN hits USING (file_id, field_name)
