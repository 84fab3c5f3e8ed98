WITH words AS (
  SELECT column_name, lower(unnest(regexp_extract_all(cell, '[A-Za-z]+'))) AS word
  FROM $read_manifest_files UNPIVOT (cell FOR column_name IN (
    passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked
  ))
)
SELECT column_name, count(word) AS words, count(DISTINCT word) AS distinct_words,
  avg(length(word)) AS word_mean, quantile_disc(length(word), 0.5)::INTEGER AS word_median,
  stddev_samp(length(word)) AS word_sd
FROM unnest(['passenger_id', 'survived', 'pclass', 'name', 'sex', 'age', 'sibsp', 'parch',
  'ticket', 'fare', 'cabin', 'embarked', 'all']) AS names(column_name)
LEFT JOIN (FROM words UNION ALL SELECT 'all', word FROM words) USING (column_name)
GROUP BY column_name
