WITH expected AS (
  SELECT *, passengers - survived_count AS died_count,
    passengers * sum(survived_count) OVER whole / sum(passengers) OVER whole AS to_survive,
    passengers * sum(died_count) OVER whole / sum(passengers) OVER whole AS to_die
  FROM $outcome_counts WINDOW whole AS (PARTITION BY feature)
),
statistics AS (
  SELECT feature, coalesce(sum(passengers), 0)::BIGINT AS passengers,
    count(passengers) AS categories,
    CASE WHEN count(*) > 1 AND min(to_survive) > 0 AND min(to_die) > 0 THEN sum(
      (survived_count - to_survive) ** 2 / to_survive + (died_count - to_die) ** 2 / to_die
    ) END AS chi_square
  FROM unnest(['sex', 'pclass', 'embarked', 'age_group', 'family_size', 'title', 'fare_group',
    'deck', 'is_alone']) AS names(feature)
  LEFT JOIN expected USING (feature) GROUP BY feature
)
SELECT *, sqrt(chi_square / passengers) AS cramers_v FROM statistics
