SELECT row_number() OVER (ORDER BY passenger_id NULLS FIRST) AS position, passenger_id,
  survived, pclass, sex, age, family_size, is_alone, title, age_group, fare_group, deck
FROM $process_passengers
