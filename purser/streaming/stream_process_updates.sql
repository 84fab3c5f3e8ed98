WITH raw_rows AS (SELECT DISTINCT * EXCLUDE (received_at) FROM passenger_updates),
cleaned_rows AS $filled_cells
SELECT * FROM $derived_features
