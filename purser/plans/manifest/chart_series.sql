WITH charts(stat_table, chart, title, xlabel, ylabel) AS (VALUES
  ('survival_by_sex', 'survival_by_sex', 'Survival Rate by Sex', 'Sex', 'Survival rate (%)'),
  ('survival_by_pclass', 'survival_by_pclass', 'Survival Rate by Passenger Class',
    'Passenger class', 'Survival rate (%)'),
  ('survival_by_embarked', 'survival_by_embarked', 'Survival Rate by Embarked Port',
    'Embarked', 'Survival rate (%)'),
  ('survival_by_age_group', 'survival_by_age_group', 'Survival Rate by Age Group',
    'Age group', 'Survival rate (%)'),
  ('survival_by_family_size', 'family_size_distribution', 'Passenger Count by Family Size',
    'Family size', 'Passengers'),
  ('fare_by_pclass', 'fare_by_pclass', 'Average Fare by Passenger Class',
    'Passenger class', 'Average fare')
)
SELECT chart, title, xlabel, ylabel,
  row_number() OVER (
    PARTITION BY chart
    ORDER BY group_value IS NOT NULL,
      if(xlabel IN ('Passenger class', 'Family size'), TRY_CAST(group_value AS INTEGER), 0),
      group_value
  )::INTEGER AS pos,
  coalesce(group_value, 'None') AS label,
  coalesce(CASE ylabel WHEN 'Passengers' THEN total_passengers WHEN 'Average fare' THEN avg_fare
    ELSE survival_rate_percent END, 0) AS value,
  printf('%.2f', value) AS value_text
FROM $survival_stats_tables JOIN charts USING (stat_table)
