SELECT word, count(*) AS count, row_number() OVER by_frequency AS position,
  sum(count(*)) OVER by_frequency / sum(count(*)) OVER () AS coverage
FROM $book_words GROUP BY word WINDOW by_frequency AS (ORDER BY count(*) DESC, word)
