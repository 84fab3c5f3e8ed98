-- The rows of raw_rows with their cells read, their gaps filled and their codes standardised.
SELECT cells.* REPLACE (
  lower(trim(sex, ' ')) AS sex,
  coalesce(age, age_median) AS age,
  coalesce(fare, fare_median) AS fare,
  coalesce(cabin, cabin_fill) AS cabin,
  upper(trim(coalesce(embarked, embarked_fill), ' ')) AS embarked
)
FROM $read_cells cells, $fill_values one_row
