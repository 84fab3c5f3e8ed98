WITH RECURSIVE steps AS (
  SELECT 0 AS step, pclass, fare FROM $typed_passengers WHERE fare IS NOT NULL
  UNION ALL
  SELECT step + 1, pclass, fare FROM steps WHERE step < 30
  WINDOW class AS (PARTITION BY pclass)
  QUALIFY min(fare) OVER class = max(fare) OVER class
    OR abs(fare - avg(fare) OVER class) <= 3 * stddev_samp(fare) OVER class
),
figures AS (
  SELECT step, pclass, count(*) AS kept, avg(fare) AS mean_fare, stddev_samp(fare) AS sd_fare,
    min(fare) AS min_fare, max(fare) AS max_fare
  FROM steps GROUP BY step, pclass
)
SELECT pclass, (count(DISTINCT kept) OVER class - 1)::INTEGER AS rounds, kept,
  max(kept) OVER class - kept AS removed, mean_fare, sd_fare, min_fare, max_fare
FROM figures WINDOW class AS (PARTITION BY pclass) QUALIFY step = 30
