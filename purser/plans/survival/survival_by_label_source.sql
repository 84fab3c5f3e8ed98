WITH marked AS (
  SELECT sex, survived,
    EXISTS (FROM passengers_labelled l WHERE l.passenger_id = p.passenger_id) AS labelled,
    EXISTS (FROM passengers_unlabelled u WHERE u.passenger_id = p.passenger_id) AS unlabelled
  FROM $process_passengers p
)
SELECT
  CASE WHEN labelled = unlabelled THEN 'mixed' WHEN labelled THEN 'observed'
    ELSE 'backfilled' END AS label_source,
  sex, count(*) AS total_passengers, count(*) - count(survived) AS without_outcome,
  sum(survived)::BIGINT AS survived_count, 100 * avg(survived) AS survival_rate_percent
FROM marked GROUP BY 1, 2
