WITH raw_rows AS (
  SELECT *, age AS raw_age, fare AS raw_fare, cabin AS raw_cabin, embarked AS raw_embarked
  FROM (FROM passengers_labelled UNION ALL BY NAME FROM passengers_unlabelled)
),
cleaned_rows AS $filled_cells,
groups AS (
  SELECT survived, unnest([
    {feature: 'age_group', group_value: age_group, cell: raw_age},
    {feature: 'fare_group', group_value: fare_group, cell: raw_fare},
    {feature: 'deck', group_value: deck, cell: raw_cabin},
    {feature: 'embarked', group_value: embarked, cell: raw_embarked}
  ], recursive := true)
  FROM $derived_features
),
judged AS (
  SELECT *, cell IS NOT NULL AND CASE WHEN feature IN ('deck', 'embarked')
    THEN NOT regexp_full_match(cell, ' *(nan|NaN|null|NULL|None|none)? *')
    ELSE regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
      AND coalesce(isfinite(TRY_CAST(cell AS DOUBLE)), false) END AS is_given
  FROM groups
)
SELECT feature, group_value,
  count(*) FILTER (is_given) AS given_rows,
  count(*) FILTER (NOT is_given) AS filled_rows,
  filled_rows / count(*) AS filled_share,
  100 * avg(survived) FILTER (is_given) AS given_survival_percent,
  100 * avg(survived) FILTER (NOT is_given) AS filled_survival_percent
FROM judged GROUP BY feature, group_value
