WITH raw_rows AS $latest_updates
SELECT sex, pclass, count(*) AS total_passengers, sum(survived)::BIGINT AS survived_count,
  100 * avg(survived) AS survival_rate_percent, avg(age) AS avg_age, avg(fare) AS avg_fare
FROM $typed_cells GROUP BY sex, pclass
