WITH texts(owner, text) AS (SELECT book_id, line FROM book_lines)
SELECT owner AS book_id, word FROM $unicode_word_occurrences
