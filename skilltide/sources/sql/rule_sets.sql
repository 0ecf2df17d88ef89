-- The cleaning rules; of equal terms in a set, the first.
SELECT * FROM cleaning_rules QUALIFY row_number() OVER (PARTITION BY rule_set, term ORDER BY rule_no) = 1
