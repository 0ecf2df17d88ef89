-- The characters that trimming removes.
SELECT string_agg(chr(code::INTEGER), '') AS blanks
FROM range(1, 12289) codes(code)
WHERE regexp_matches(chr(code::INTEGER), '[\p{Z}\t\n\v\f\r\x85]')
