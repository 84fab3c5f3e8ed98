WITH names(place, column_name) AS (VALUES
  (1, 'survived'), (2, 'pclass'), (3, 'age'), (4, 'sibsp'), (5, 'parch'), (6, 'fare'),
  (7, 'family_size'), (8, 'is_alone')
),
cells AS MATERIALIZED (
  SELECT * FROM (
    SELECT passenger_id, unnest(range(1, 9)) AS place,
      unnest([survived, pclass, age, sibsp, parch, fare, family_size, is_alone]) AS value
    FROM $process_passengers
  ) WHERE value IS NOT NULL
),
figures AS (
  SELECT x.place AS a_place, y.place AS b_place, count(*) AS pair_rows,
    CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value)
      THEN corr(x.value, y.value) END AS correlation
  FROM cells x JOIN cells y ON x.passenger_id IS NOT DISTINCT FROM y.passenger_id
  GROUP BY 1, 2
)
SELECT a.column_name AS column_a, b.column_name AS column_b,
  coalesce(pair_rows, 0) AS pair_rows, correlation
FROM names a JOIN names b ON a.place < b.place
LEFT JOIN figures ON a_place = a.place AND b_place = b.place
