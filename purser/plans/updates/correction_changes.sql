WITH raw_rows AS $latest_updates,
versions AS (
  SELECT COLUMNS(*)::VARCHAR FROM (
    SELECT 'old' AS version, * FROM $clean_passengers
    UNION ALL BY NAME
    SELECT 'new' AS version, * EXCLUDE (update_id) FROM $filled_cells
  )
),
cells AS (
  FROM versions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (version, passenger_id)))
),
compared AS (
  SELECT column_name, CASE
    WHEN old.cell IS NOT DISTINCT FROM new.cell THEN 'unchanged'
    WHEN column_name IN ('age', 'fare')
      AND TRY_CAST(old.cell AS DOUBLE) = TRY_CAST(new.cell AS DOUBLE) THEN 'unchanged'
    WHEN old.cell IS NULL THEN 'added' WHEN new.cell IS NULL THEN 'cleared' ELSE 'replaced'
  END AS kind
  FROM cells old JOIN cells new USING (passenger_id, column_name)
  WHERE old.version = 'old' AND new.version = 'new'
)
SELECT column_name,
  count(*) FILTER (kind = 'unchanged') AS unchanged,
  count(*) FILTER (kind = 'replaced') AS replaced,
  count(*) FILTER (kind = 'added') AS added,
  count(*) FILTER (kind = 'cleared') AS cleared
FROM unnest(['survived', 'pclass', 'name', 'sex', 'age', 'sibsp', 'parch', 'ticket', 'fare',
  'cabin', 'embarked']) AS names(column_name)
LEFT JOIN compared USING (column_name)
GROUP BY column_name
