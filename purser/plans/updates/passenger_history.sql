WITH raw_rows AS (
  SELECT DISTINCT * EXCLUDE (received_at) FROM passenger_updates WHERE passenger_id IS NOT NULL
)
SELECT * EXCLUDE (update_id, changed_at), update_id, changed_at AS valid_from,
  lead(changed_at) OVER by_age AS valid_to, lead(update_id) OVER by_age AS superseded_by
FROM (FROM $clean_passengers UNION ALL BY NAME FROM $filled_cells)
WINDOW by_age AS (PARTITION BY passenger_id ORDER BY changed_at NULLS FIRST, update_id NULLS FIRST)
