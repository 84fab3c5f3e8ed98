WITH raw_rows AS $merge_passengers
SELECT * FROM $filled_cells
QUALIFY 1 = row_number() OVER (
  PARTITION BY passenger_id
  ORDER BY survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked
)
