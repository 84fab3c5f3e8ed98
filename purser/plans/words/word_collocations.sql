WITH texts(owner, text) AS (SELECT {book_id: book_id, line_no: line_no}, line FROM book_lines),
lines AS (SELECT owner.book_id, owner.line_no, words FROM $unicode_word_lists),
pairs AS (
  SELECT book_id, unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word FROM lines
  UNION ALL
  SELECT one.book_id, one.words[-1], next.words[1]
  FROM lines one JOIN lines next ON next.book_id = one.book_id AND next.line_no = one.line_no + 1
)
SELECT first_word, second_word, count(*) AS count, count(DISTINCT book_id) AS books,
  count(*)::DOUBLE * sum(count(*)) OVER () / sum(count(*)) OVER (PARTITION BY first_word)
    / sum(count(*)) OVER (PARTITION BY second_word) AS lift
FROM pairs WHERE first_word IS NOT NULL AND second_word IS NOT NULL
GROUP BY first_word, second_word QUALIFY count(*) >= 5
