-- The rows of raw_rows with their cells read and their codes standardised.
SELECT * REPLACE (lower(trim(sex, ' ')) AS sex, upper(trim(embarked, ' ')) AS embarked)
FROM $read_cells
