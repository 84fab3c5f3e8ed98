WITH raw_rows AS $merge_passengers, cells AS $read_cells
SELECT
  coalesce((SELECT quantile_disc(age, 0.5) FROM cells), 0) AS age_median,
  coalesce((SELECT quantile_disc(fare, 0.5) FROM cells), 0) AS fare_median,
  coalesce((SELECT cabin FROM cells GROUP BY cabin ORDER BY count(cabin) DESC, cabin LIMIT 1),
    'Unknown') AS cabin_fill,
  coalesce((SELECT embarked FROM cells GROUP BY 1 ORDER BY count(embarked) DESC, embarked LIMIT 1),
    'Unknown') AS embarked_fill
