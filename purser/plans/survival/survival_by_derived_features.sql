WITH shares AS (
  SELECT *, passengers AS n, survived_count / passengers AS p, 1.96::DOUBLE AS z,
    z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS reach
  FROM $outcome_counts WHERE feature IN ('deck', 'fare_group', 'is_alone')
)
SELECT feature, group_value, passengers, survived_count, 100 * p AS survival_rate_percent,
  if(p = 0, 0, 100 * (p + z * z / (2 * n) - reach) / (1 + z * z / n)) AS low_percent,
  if(p = 1, 100, 100 * (p + z * z / (2 * n) + reach) / (1 + z * z / n)) AS high_percent
FROM shares
