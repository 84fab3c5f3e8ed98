WITH counts AS (
  SELECT column_name, value, count(*) FILTER (source = 'labelled') AS a,
    count(*) FILTER (source = 'unlabelled') AS b
  FROM (
    SELECT source, pclass::VARCHAR AS pclass, sex, embarked, sibsp::VARCHAR AS sibsp,
      parch::VARCHAR AS parch, if(age = 0, 0, age)::VARCHAR AS age,
      if(fare = 0, 0, fare)::VARCHAR AS fare
    FROM $typed_passengers
  ) UNPIVOT (value FOR column_name IN (pclass, sex, embarked, age, sibsp, parch, fare))
  GROUP BY column_name, value
),
gaps AS (
  SELECT column_name, a, b,
    abs(a / nullif(sum(a) OVER whole, 0) - b / nullif(sum(b) OVER whole, 0)) AS at_value,
    abs(sum(a) OVER so_far / nullif(sum(a) OVER whole, 0)
      - sum(b) OVER so_far / nullif(sum(b) OVER whole, 0)) AS up_to_value
  FROM counts
  WINDOW whole AS (PARTITION BY column_name),
    so_far AS (PARTITION BY column_name ORDER BY TRY_CAST(value AS DOUBLE))
)
SELECT column_name, coalesce(sum(a), 0)::BIGINT AS labelled_values,
  coalesce(sum(b), 0)::BIGINT AS unlabelled_values,
  if(column_name IN ('pclass', 'sex', 'embarked'), sum(at_value) / 2, max(up_to_value)) AS distance
FROM unnest(['pclass', 'sex', 'embarked', 'age', 'sibsp', 'parch', 'fare']) AS names(column_name)
LEFT JOIN gaps USING (column_name) GROUP BY column_name
