SELECT decile, min(fare) AS min_fare, max(fare) AS max_fare, count(*) AS total_passengers,
  sum(survived)::BIGINT AS survived_count, 100 * avg(survived) AS survival_rate_percent
FROM (
  SELECT *, (1 + 10 * (rank() OVER (ORDER BY fare) - 1) // count(*) OVER ())::INTEGER AS decile
  FROM $clean_passengers
)
GROUP BY decile
