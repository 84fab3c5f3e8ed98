WITH cleaned_rows AS $typed_passengers,
candidates AS (
  SELECT source, passenger_id, pclass, title, age AS given,
    quantile_disc(age, 0.5) OVER (PARTITION BY pclass, title) AS class_title,
    quantile_disc(age, 0.5) OVER (PARTITION BY pclass) AS class,
    quantile_disc(age, 0.5) OVER () AS overall
  FROM $derived_features
)
SELECT source, passenger_id, pclass, title, coalesce(given, class_title, class, overall, 0) AS age,
  CASE WHEN given IS NOT NULL THEN 'given' WHEN class_title IS NOT NULL THEN 'class_title'
    WHEN class IS NOT NULL THEN 'class' WHEN overall IS NOT NULL THEN 'overall'
    ELSE 'default' END AS age_origin
FROM candidates
