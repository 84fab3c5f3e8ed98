WITH raw_rows AS $latest_updates
SELECT * FROM $clean_passengers ANTI JOIN raw_rows USING (passenger_id)
UNION ALL BY NAME
SELECT * FROM $filled_cells
