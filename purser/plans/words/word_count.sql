SELECT word, count(*) AS count FROM $table_word_occurrences GROUP BY word
