-- The characters that stripping removes.
SELECT string_agg(chr(code::INT), '') AS characters
FROM range(1, 12289) AS codes(code)
WHERE regexp_full_match(chr(code::INT), '[\t-\r\x1c-\x1f\x85\p{Z}]')
