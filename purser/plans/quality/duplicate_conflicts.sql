SELECT passenger_id, count(*) AS row_count,
  count(DISTINCT (survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked))
    AS versions,
  concat_ws(',',
    if(count(DISTINCT survived) > 1, 'survived', NULL),
    if(count(DISTINCT pclass) > 1, 'pclass', NULL),
    if(count(DISTINCT name) > 1, 'name', NULL),
    if(count(DISTINCT sex) > 1, 'sex', NULL),
    if(count(DISTINCT age) > 1, 'age', NULL),
    if(count(DISTINCT sibsp) > 1, 'sibsp', NULL),
    if(count(DISTINCT parch) > 1, 'parch', NULL),
    if(count(DISTINCT ticket) > 1, 'ticket', NULL),
    if(count(DISTINCT fare) > 1, 'fare', NULL),
    if(count(DISTINCT cabin) > 1, 'cabin', NULL),
    if(count(DISTINCT embarked) > 1, 'embarked', NULL)
  ) AS conflicting_columns
FROM $typed_passengers WHERE passenger_id IS NOT NULL GROUP BY passenger_id HAVING count(*) > 1
