SELECT
  coalesce(nullif(concat_ws(',',
    if(grouping(sex) = 0, 'sex', NULL), if(grouping(pclass) = 0, 'pclass', NULL),
    if(grouping(age_group) = 0, 'age_group', NULL), if(grouping(embarked) = 0, 'embarked', NULL)
  ), ''), 'all') AS grouped_by,
  sex, pclass, age_group, embarked,
  count(*) AS total_passengers, sum(survived)::BIGINT AS survived_count,
  100 * avg(survived) AS survival_rate_percent, avg(age) AS avg_age, avg(fare) AS avg_fare
FROM $process_passengers GROUP BY CUBE (sex, pclass, age_group, embarked) HAVING count(*) > 0
