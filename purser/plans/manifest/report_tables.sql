-- The seven report tables of cleaned_rows. Rounding goes through decimals, where ties are exact.
WITH grouped AS (
  SELECT age, fare, unnest([
    {stat_table: 'survival_by_sex', group_value: sex, outcome: survived},
    {stat_table: 'survival_by_pclass', group_value: pclass::VARCHAR, outcome: survived},
    {stat_table: 'survival_by_embarked', group_value: embarked, outcome: survived},
    {stat_table: 'survival_by_age_group', group_value: age_group, outcome: survived},
    {stat_table: 'survival_by_family_size', group_value: family_size::VARCHAR, outcome: survived},
    {stat_table: 'survival_by_title', group_value: title, outcome: survived},
    {stat_table: 'fare_by_pclass', group_value: pclass::VARCHAR, outcome: NULL}
  ], recursive := true)
  FROM $derived_features
)
SELECT stat_table, group_value, count(*) AS total_passengers,
  sum(outcome)::BIGINT AS survived_count,
  round((100 * avg(outcome))::DECIMAL(38, 9), 2)::DOUBLE AS survival_rate_percent,
  round(avg(age)::DECIMAL(38, 9), 2)::DOUBLE AS avg_age,
  round(avg(fare)::DECIMAL(38, 9), 2)::DOUBLE AS avg_fare
FROM grouped GROUP BY stat_table, group_value
