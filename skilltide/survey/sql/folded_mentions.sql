-- uses: folded_responses
SELECT *, unnest(string_split(technologies_used, ';')) AS technology FROM folded_responses
