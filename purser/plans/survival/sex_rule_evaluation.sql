WITH raw_rows AS (FROM passengers_labelled),
scored AS (
  SELECT pclass, survived, if(sex = 'female', 1, 0) AS predicted
  FROM $typed_cells WHERE survived IN (0, 1)
)
SELECT pclass,
  count(*) FILTER (predicted = 1 AND survived = 1) AS true_positives,
  count(*) FILTER (predicted = 1 AND survived = 0) AS false_positives,
  count(*) FILTER (predicted = 0 AND survived = 0) AS true_negatives,
  count(*) FILTER (predicted = 0 AND survived = 1) AS false_negatives,
  avg(if(predicted = survived, 1, 0)) AS accuracy,
  avg(survived) FILTER (predicted = 1) AS "precision",
  avg(predicted) FILTER (survived = 1) AS recall
FROM scored GROUP BY pclass
