WITH texts(owner, text) AS (SELECT lang, text FROM documents)
SELECT lang, document_count, count(word) AS words, count(DISTINCT word) AS distinct_words,
  avg(length(word)) AS word_mean, quantile_disc(length(word), 0.5)::INTEGER AS word_median,
  stddev_samp(length(word)) AS word_sd
FROM (SELECT lang, count(*) AS document_count FROM documents GROUP BY lang)
LEFT JOIN $unicode_word_occurrences ON lang IS NOT DISTINCT FROM owner
GROUP BY lang, document_count
