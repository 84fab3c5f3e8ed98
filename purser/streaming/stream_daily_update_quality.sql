WITH raw_rows AS (FROM passenger_updates)
SELECT changed_at::DATE AS change_date, count(*) AS deliveries,
  count(DISTINCT update_id) AS updates,
  count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_updates,
  count(DISTINCT update_id) FILTER (passenger_id IS NULL) AS without_id,
  count(DISTINCT update_id) FILTER (age IS NULL) AS without_age
FROM $read_cells GROUP BY 1
