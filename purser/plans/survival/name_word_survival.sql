SELECT word, count(*) AS total_passengers, sum(survived)::BIGINT AS survived_count,
  100 * avg(survived) AS survival_rate_percent, avg(age) AS avg_age, avg(fare) AS avg_fare
FROM (
  SELECT DISTINCT passenger_id, survived, age, fare,
    lower(unnest(regexp_extract_all(name, '[A-Za-z]+'))) AS word
  FROM $clean_passengers
)
GROUP BY word
