-- The list of words of each of texts(owner, text), which the enclosing statement defines.
-- DuckDB's lower knows no final sigma, so that is put in first.
SELECT owner, regexp_extract_all(
  regexp_replace(
    lower(regexp_replace(text, '([\p{Lu}\p{Ll}])Σ([''’.:\p{Mn}]*([^\p{Lu}\p{Ll}''’.:\p{Mn}]|\z))',
      '\1ς\2', 'g')),
    '[^\p{L}\p{N}_\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]', '', 'g'),
  '[\p{L}\p{N}_]+'
) AS words
FROM texts
