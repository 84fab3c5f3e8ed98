WITH cleaned_rows AS $clean_passengers
SELECT * FROM $derived_features
