WITH outcomes AS (
  SELECT kind, passenger_id, min(TRY_CAST(survived AS INTEGER)) AS outcome
  FROM (
    SELECT 'observed' AS kind, passenger_id, survived FROM passengers_labelled
    UNION ALL SELECT 'supplied', passenger_id, survived FROM survival_labels
  )
  WHERE regexp_full_match(survived, ' *([+-]?0+|[+]?0*1) *')
  GROUP BY kind, passenger_id HAVING count(DISTINCT TRY_CAST(survived AS INTEGER)) = 1
)
SELECT o.outcome AS observed, s.outcome AS supplied, count(*) AS passengers,
  count(*) / sum(count(*)) OVER (PARTITION BY o.outcome) AS share_of_observed
FROM outcomes o JOIN outcomes s USING (passenger_id)
WHERE o.kind = 'observed' AND s.kind = 'supplied'
GROUP BY o.outcome, s.outcome
