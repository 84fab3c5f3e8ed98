SELECT avg(length(word)) AS word_mean FROM $table_word_occurrences
