SELECT embarked, pclass,
  row_number() OVER (PARTITION BY embarked, pclass ORDER BY fare DESC, passenger_id)::INTEGER
    AS position,
  passenger_id, name, fare
FROM $clean_passengers QUALIFY position <= 10
