SELECT CASE
    WHEN form IN ('mr', 'señor', 'herr') THEN 'Mr'
    WHEN form IN ('mrs', 'mme', 'señora', 'frau') THEN 'Mrs'
    WHEN form IN ('miss', 'ms', 'mlle', 'señorita') THEN 'Miss'
    WHEN form = 'master' THEN 'Master'
    WHEN form IN ('dr', 'prof', 'rev') THEN 'Profession'
    WHEN form IN ('capt', 'col', 'lt', 'major') THEN 'Officer'
    WHEN form IN ('sir', 'dame', 'lord', 'lady', 'baron', 'baroness', 'count', 'countess')
      THEN 'Nobility'
    WHEN title <> '' THEN 'Other' ELSE 'Untitled'
  END AS title_group,
  count(DISTINCT title) AS spellings, count(*) AS total_passengers,
  sum(survived)::BIGINT AS survived_count, 100 * avg(survived) AS survival_rate_percent,
  avg(age) AS avg_age, avg(fare) AS avg_fare
FROM (SELECT *, lower(regexp_extract(title, '[^ ,]*\z')) AS form FROM $process_passengers)
GROUP BY title_group
