WITH observed AS (
  SELECT survived, sex, pclass, embarked, age_group, fare_group, is_alone::VARCHAR AS is_alone, deck
  FROM $process_passengers ANTI JOIN passengers_unlabelled USING (passenger_id)
  WHERE survived IN (0, 1) AND passenger_id IS NOT NULL
),
own AS (
  SELECT feature, group_value, sex, pclass,
    sum(survived)::DOUBLE AS a, sum(1 - survived)::DOUBLE AS b
  FROM observed UNPIVOT INCLUDE NULLS (
    group_value FOR feature IN (embarked, age_group, fare_group, is_alone, deck)
  )
  GROUP BY ALL
),
fourfold AS (
  SELECT *, sum(a) OVER stratum - a AS c, sum(b) OVER stratum - b AS d,
    sum(a + b) OVER stratum AS n, sum(a) OVER whole AS all_lived, sum(b) OVER whole AS all_died
  FROM own WINDOW stratum AS (PARTITION BY feature, sex, pclass), whole AS (PARTITION BY feature)
),
pooled AS (
  SELECT feature, group_value, sum(a) AS lived, sum(b) AS died,
    lived * (max(all_died) - died) / nullif(died * (max(all_lived) - lived), 0) AS crude,
    sum(a * d / n) AS r, sum(b * c / n) AS s,
    CASE WHEN r > 0 AND s > 0 THEN sqrt(
      sum((a + d) * a * d / n ** 2) / (2 * r * r)
      + sum(((a + d) * b * c + (b + c) * a * d) / n ** 2) / (2 * r * s)
      + sum((b + c) * b * c / n ** 2) / (2 * s * s)
    ) END AS log_error
  FROM fourfold GROUP BY feature, group_value
)
SELECT feature, group_value, (lived + died)::BIGINT AS passengers, lived::BIGINT AS survived_count,
  crude AS crude_odds_ratio, r / nullif(s, 0) AS adjusted_odds_ratio,
  adjusted_odds_ratio * exp(-1.96 * log_error) AS adjusted_low,
  adjusted_odds_ratio * exp(1.96 * log_error) AS adjusted_high
FROM pooled
