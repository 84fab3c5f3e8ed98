WITH groups AS (
  SELECT column_name, pclass, count(*) AS n, list(value ORDER BY value) AS ascending
  FROM $typed_passengers UNPIVOT (value FOR column_name IN (age, fare))
  GROUP BY column_name, pclass
),
figures AS (
  SELECT column_name, pclass, ascending, n AS value_count, ascending[1] AS minimum,
    ascending[(n + 3) // 4] AS q1, ascending[(n + 1) // 2] AS median,
    ascending[(3 * n + 3) // 4] AS q3, ascending[n] AS maximum
  FROM groups
)
SELECT * EXCLUDE (ascending),
  len(list_filter(ascending, lambda v: v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)))
    AS outliers
FROM figures
