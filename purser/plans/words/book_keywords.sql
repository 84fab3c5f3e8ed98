WITH counts AS (
  SELECT book_id, word, count(*) AS count,
    (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS corpus_count,
    corpus_count::DOUBLE * sum(count(*)) OVER (PARTITION BY book_id)
      / sum(count(*)) OVER () AS expected
  FROM $book_words GROUP BY book_id, word
),
scored AS (
  SELECT *, corpus_count - count AS elsewhere, 2 * (count * ln(count / expected)
    + if(elsewhere = 0, 0, elsewhere * ln(elsewhere / (corpus_count - expected)))) AS keyness
  FROM counts WHERE count > expected
)
SELECT book_id,
  row_number() OVER (PARTITION BY book_id ORDER BY keyness DESC, word)::INTEGER AS position,
  word, count, corpus_count, keyness
FROM scored QUALIFY position <= 10
