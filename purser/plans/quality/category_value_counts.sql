SELECT column_name, value, count(*) AS occurrences,
  count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
  row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1 AS is_mode
FROM $typed_passengers UNPIVOT (value FOR column_name IN (sex, ticket, cabin, embarked))
GROUP BY column_name, value
