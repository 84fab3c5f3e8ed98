SELECT (SELECT count(*) FROM book_lines) AS line_count, count(*) AS words,
  avg(length(word)) AS word_mean, quantile_disc(length(word), 0.5)::INTEGER AS word_median,
  stddev_samp(length(word)) AS word_sd
FROM $book_words
