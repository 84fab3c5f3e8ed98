WITH keyed AS (
  SELECT passenger_id, fare, if(survived IN (0, 1), survived, NULL) AS outcome,
    if(regexp_matches(ticket, '[0-9]'), upper(trim(ticket, ' ')), NULL) AS ticket_key
  FROM $clean_passengers
)
SELECT passenger_id, ticket_key, 1 + count(*) OVER others AS ticket_size,
  fare / ticket_size AS fare_per_head, count(outcome) OVER others AS known_companions,
  avg(outcome) OVER others AS companion_survival_rate
FROM keyed
WINDOW others AS (
  PARTITION BY ticket_key, if(ticket_key IS NULL, passenger_id, NULL)
  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
