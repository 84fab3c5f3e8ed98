SELECT avg(length(word)) AS word_mean,
  coalesce(quantile_disc(length(word), 0.5), 0)::DOUBLE AS word_median,
  stddev_samp(length(word)) AS word_sd,
  concat_ws(chr(10),
    'WordMean: ' || coalesce(printf('%.4f', word_mean), 'null'),
    'WordMedian: ' || printf('%.1f', word_median),
    'WordSD: ' || coalesce(printf('%.4f', word_sd), 'null')
  ) AS report
FROM $book_words
