SELECT book_id, line_count, count(word) AS words, count(DISTINCT word) AS distinct_words,
  avg(length(word)) AS word_mean, quantile_disc(length(word), 0.5)::INTEGER AS word_median,
  stddev_samp(length(word)) AS word_sd
FROM (SELECT book_id, count(*) AS line_count FROM book_lines GROUP BY book_id)
LEFT JOIN $book_words USING (book_id)
GROUP BY book_id, line_count
