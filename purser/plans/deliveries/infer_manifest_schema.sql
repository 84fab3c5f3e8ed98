WITH cells AS (
  SELECT file_id, column_name, trim(raw_cell, ' ') AS cell,
    regexp_full_match(cell, '[+-]?[0-9]+') AS is_whole,
    regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_decimal
  FROM $read_manifest_files
  UNPIVOT INCLUDE NULLS (raw_cell FOR column_name IN (
    passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked
  ))
)
SELECT file_id, column_name, count(cell) AS filled_cells,
  CASE count(cell)
    WHEN 0 THEN 'string'
    WHEN count(TRY_CAST(cell AS INTEGER)) FILTER (is_whole) THEN 'int'
    WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (is_whole) THEN 'bigint'
    WHEN count(*) FILTER (cell = 'NaN' OR is_decimal AND isfinite(TRY_CAST(cell AS DOUBLE)))
      THEN 'double'
    ELSE 'string'
  END AS inferred_type
FROM cells GROUP BY file_id, column_name
