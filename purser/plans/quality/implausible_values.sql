WITH cleaned_rows AS $typed_passengers,
checks AS (
  SELECT source, passenger_id,
    survived NOT IN (0, 1) AS outcome_not_0_or_1,
    pclass NOT IN (1, 2, 3) AS class_not_1_to_3,
    sex NOT IN ('male', 'female') AS sex_unknown,
    age < 0 OR age > 100 AS age_out_of_range,
    sibsp < 0 OR parch < 0 AS relatives_negative,
    fare < 0 AS fare_negative,
    NOT regexp_full_match(embarked, '[A-Z]') AS port_not_a_letter,
    title = '' AS name_without_title,
    CASE WHEN sex IN ('male', 'female') AND title IN ('Mr', 'Master', 'Mrs', 'Miss', 'Ms')
      THEN (sex = 'male') <> (title IN ('Mr', 'Master')) END AS title_against_sex,
    age < 13 AND family_size = 1 AS child_alone
  FROM $derived_features
)
SELECT source, rule, count(is_broken) AS checked_rows, count(*) FILTER (is_broken) AS violations,
  avg(is_broken::INTEGER) AS share, min(passenger_id) FILTER (is_broken) AS first_passenger_id
FROM checks UNPIVOT INCLUDE NULLS (is_broken FOR rule IN (* EXCLUDE (source, passenger_id)))
GROUP BY source, rule
