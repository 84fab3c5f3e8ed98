WITH raw_rows AS (
  SELECT 'labelled' AS source, * FROM passengers_labelled
  UNION ALL BY NAME
  SELECT 'unlabelled' AS source, * FROM passengers_unlabelled
)
SELECT * FROM $typed_cells
