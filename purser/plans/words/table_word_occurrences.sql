SELECT lower(unnest(regexp_extract_all(
  concat_ws(' ', pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked), '[A-Za-z]+'
))) AS word
FROM passengers_unlabelled
