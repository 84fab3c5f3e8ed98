SELECT source, age IS NULL AS age_missing, fare IS NULL AS fare_missing,
  cabin IS NULL AS cabin_missing, embarked IS NULL AS embarked_missing, count(*) AS row_count,
  count(*) / sum(count(*)) OVER (PARTITION BY source) AS share,
  100 * avg(survived) AS survival_rate_percent
FROM $typed_passengers GROUP BY 1, 2, 3, 4, 5
