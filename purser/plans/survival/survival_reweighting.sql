WITH RECURSIVE marked AS (
  SELECT *, survived IN (0, 1) AND passenger_id IS NOT NULL
    AND NOT EXISTS (FROM passengers_unlabelled u WHERE u.passenger_id = p.passenger_id) AS seen
  FROM $process_passengers p
),
steps AS (
  SELECT 0 AS step, sex, pclass, age_group, embarked, count(*) AS everyone,
    count(*) FILTER (seen) AS observed, count(*) FILTER (seen AND survived = 1) AS survivors,
    1::DOUBLE AS weight
  FROM marked GROUP BY sex, pclass, age_group, embarked
  UNION ALL
  SELECT step + 1, sex, pclass, age_group, embarked, everyone, observed, survivors,
    if(observed = 0, 0, weight * sum(everyone) OVER alike / sum(weight * observed) OVER alike)
  FROM steps WHERE step < 80
  WINDOW alike AS (PARTITION BY [sex, pclass::VARCHAR, age_group, embarked][step % 4 + 1])
)
SELECT sex, pclass, age_group, embarked, observed, weight, weight * survivors AS estimated_survivors
FROM steps WHERE step = 80 AND observed > 0
