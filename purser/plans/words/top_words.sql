SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INTEGER AS position, word,
  count(*) AS count
FROM $book_words_by_tokenizer WHERE tokenizer = 'ascii' GROUP BY word QUALIFY position <= 30
