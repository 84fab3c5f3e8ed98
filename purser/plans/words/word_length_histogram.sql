SELECT tokenizer, word_length, count(*) AS occurrences, count(DISTINCT word) AS distinct_words,
  sum(count(*)) OVER (PARTITION BY tokenizer ORDER BY word_length)
    / sum(count(*)) OVER (PARTITION BY tokenizer) AS cumulative_share
FROM (SELECT *, length(word)::INTEGER AS word_length FROM $book_words_by_tokenizer)
GROUP BY tokenizer, word_length
