SELECT quantile_disc(length(word), 0.5)::INTEGER AS word_median FROM $table_word_occurrences
