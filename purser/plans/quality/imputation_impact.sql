WITH cells AS (
  SELECT column_name, pclass, value,
    coalesce(quantile_disc(value, 0.5) OVER (PARTITION BY column_name), 0) AS fill_value
  FROM $typed_passengers UNPIVOT INCLUDE NULLS (value FOR column_name IN (age, fare))
)
SELECT column_name, pclass, fill_value, count(value) AS given_rows,
  count(*) - count(value) AS filled_rows,
  avg(value) AS mean_before, stddev_samp(value) AS sd_before,
  avg(coalesce(value, fill_value)) AS mean_after,
  stddev_samp(coalesce(value, fill_value)) AS sd_after
FROM cells GROUP BY column_name, pclass, fill_value
