SELECT 'unicode' AS tokenizer, word FROM $book_words
UNION ALL
SELECT 'ascii', lower(unnest(regexp_extract_all(line, '[A-Za-z]+'))) FROM book_lines
