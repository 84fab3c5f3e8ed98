-- The rows of cleaned_rows, which the enclosing statement defines, with the six features.
SELECT *,
  TRY_CAST(sibsp::BIGINT + parch + 1 AS INTEGER) AS family_size,
  if(sibsp::BIGINT + parch = 0, 1, 0) AS is_alone,
  trim(regexp_extract(name, ',[ \t-\r]*([^.]+)\.', 1), ' ') AS title,
  CASE WHEN age < 13 THEN 'Child' WHEN age < 18 THEN 'Teen' WHEN age < 60 THEN 'Adult'
    ELSE 'Senior' END AS age_group,
  CASE WHEN fare < 10 THEN 'Low' WHEN fare < 50 THEN 'Medium' ELSE 'High' END AS fare_group,
  if(cabin = 'Unknown', cabin, left(cabin, 1)) AS deck
FROM cleaned_rows
