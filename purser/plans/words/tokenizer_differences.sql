SELECT word, count(*) FILTER (tokenizer = 'ascii') AS ascii_count,
  count(*) FILTER (tokenizer = 'unicode') AS unicode_count,
  unicode_count - ascii_count AS difference
FROM $book_words_by_tokenizer GROUP BY word HAVING difference <> 0
