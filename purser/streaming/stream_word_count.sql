SELECT word, count(*) AS count FROM $book_words_by_tokenizer WHERE tokenizer = 'ascii' GROUP BY word
