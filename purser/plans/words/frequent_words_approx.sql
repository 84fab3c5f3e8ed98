SELECT word, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_words
FROM $book_words GROUP BY word QUALIFY 1000 * estimated_count >= total_words
