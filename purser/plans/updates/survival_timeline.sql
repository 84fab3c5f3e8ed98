WITH history AS MATERIALIZED (
  SELECT sex, pclass, survived, coalesce(valid_from::DATE, '-infinity') AS first_day,
    if(superseded_by IS NULL, 'infinity', coalesce(valid_to::DATE, '-infinity')) AS end_day
  FROM $passenger_history
),
days AS (SELECT DISTINCT sex, pclass, unnest([first_day, end_day]) AS day FROM history),
figures AS (
  SELECT days.*, count(first_day) AS total_passengers, sum(survived)::BIGINT AS survived_count,
    100 * avg(survived) AS survival_rate_percent
  FROM days LEFT JOIN history ON days.sex IS NOT DISTINCT FROM history.sex
    AND days.pclass IS NOT DISTINCT FROM history.pclass AND first_day <= day AND day < end_day
  WHERE day < 'infinity' GROUP BY ALL
)
SELECT sex, pclass, nullif(day, '-infinity') AS change_date,
  total_passengers - lag(total_passengers, 1, 0) OVER by_day AS passenger_change,
  total_passengers, survived_count, survival_rate_percent
FROM figures WINDOW by_day AS (PARTITION BY sex, pclass ORDER BY day)
