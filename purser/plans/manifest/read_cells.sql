-- The rows of raw_rows, which the enclosing statement defines, without markers and with numbers.
SELECT * REPLACE (
  TRY_CAST(regexp_extract(survived, '^ *([+-]?[0-9]+) *\z', 1) AS INTEGER) AS survived,
  TRY_CAST(regexp_extract(pclass, '^ *([+-]?[0-9]+) *\z', 1) AS INTEGER) AS pclass,
  TRY_CAST(regexp_extract(sibsp, '^ *([+-]?[0-9]+) *\z', 1) AS INTEGER) AS sibsp,
  TRY_CAST(regexp_extract(parch, '^ *([+-]?[0-9]+) *\z', 1) AS INTEGER) AS parch,
  CASE WHEN regexp_full_match(age, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(TRY_CAST(age AS DOUBLE)) THEN TRY_CAST(age AS DOUBLE) END AS age,
  CASE WHEN regexp_full_match(fare, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(TRY_CAST(fare AS DOUBLE)) THEN TRY_CAST(fare AS DOUBLE) END AS fare,
  if(regexp_full_match(name, ' *(nan|NaN|null|NULL|None|none)? *'), NULL, name) AS name,
  if(regexp_full_match(sex, ' *(nan|NaN|null|NULL|None|none)? *'), NULL, sex) AS sex,
  if(regexp_full_match(ticket, ' *(nan|NaN|null|NULL|None|none)? *'), NULL, ticket) AS ticket,
  if(regexp_full_match(cabin, ' *(nan|NaN|null|NULL|None|none)? *'), NULL, cabin) AS cabin,
  if(regexp_full_match(embarked, ' *(nan|NaN|null|NULL|None|none)? *'), NULL, embarked) AS embarked
)
FROM raw_rows
