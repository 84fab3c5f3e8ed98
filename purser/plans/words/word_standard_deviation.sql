SELECT stddev_samp(length(word)) AS word_standard_deviation FROM $table_word_occurrences
