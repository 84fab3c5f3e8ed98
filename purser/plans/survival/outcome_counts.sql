-- Passengers and survivors for each value of each categorical feature, among outcomes of 0 or 1.
SELECT feature, group_value, count(*) AS passengers, sum(survived)::BIGINT AS survived_count
FROM (
  SELECT survived, sex, pclass::VARCHAR AS pclass, embarked, age_group, title, fare_group, deck,
    family_size::VARCHAR AS family_size, is_alone::VARCHAR AS is_alone
  FROM $process_passengers WHERE survived IN (0, 1)
) UNPIVOT INCLUDE NULLS (group_value FOR feature IN (
  sex, pclass, embarked, age_group, family_size, title, fare_group, deck, is_alone
))
GROUP BY feature, group_value
