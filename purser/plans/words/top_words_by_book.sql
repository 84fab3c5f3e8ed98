SELECT book_id,
  row_number() OVER (PARTITION BY book_id ORDER BY count(*) DESC, word)::INTEGER AS position,
  word, count(*) AS count, (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS corpus_count,
  (count(*) / sum(count(*)) OVER (PARTITION BY book_id))
    / (corpus_count / sum(count(*)) OVER ()) AS lift
FROM $book_words GROUP BY book_id, word QUALIFY position <= 10
