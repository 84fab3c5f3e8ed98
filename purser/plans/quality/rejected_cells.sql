SELECT column_name, raw_value, count(*) AS cells, min(passenger_id) AS first_passenger_id
FROM $merge_passengers
UNPIVOT (raw_value FOR column_name IN (survived, pclass, sibsp, parch, age, fare))
WHERE trim(raw_value, ' ') NOT IN ('', 'nan', 'NaN', 'null', 'NULL', 'None', 'none')
  AND NOT coalesce(
    CASE WHEN column_name IN ('age', 'fare')
      THEN regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(raw_value AS DOUBLE))
      ELSE regexp_full_match(raw_value, ' *[+-]?[0-9]+ *')
        AND TRY_CAST(raw_value AS INTEGER) IS NOT NULL
    END, false)
GROUP BY column_name, raw_value
