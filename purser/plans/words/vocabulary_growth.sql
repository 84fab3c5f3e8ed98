WITH occurrences AS MATERIALIZED $book_words,
first_uses AS (SELECT min(book_id) AS book_id FROM occurrences GROUP BY word),
books AS (
  SELECT book_id,
    (SELECT count(*) FROM occurrences WHERE book_id = book.book_id) AS words,
    (SELECT count(*) FROM first_uses WHERE book_id = book.book_id) AS new_words
  FROM (SELECT DISTINCT book_id FROM book_lines) book
)
SELECT *, (sum(words) OVER so_far)::BIGINT AS words_so_far,
  (sum(new_words) OVER so_far)::BIGINT AS vocabulary_so_far
FROM books WINDOW so_far AS (ORDER BY book_id)
