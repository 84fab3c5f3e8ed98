WITH stacked AS (
  SELECT 'passengers_labelled' AS table_name, * FROM passengers_labelled
  UNION ALL BY NAME SELECT 'passengers_unlabelled' AS table_name, * FROM passengers_unlabelled
  UNION ALL BY NAME SELECT 'survival_labels' AS table_name, * FROM survival_labels
),
cells AS (
  SELECT table_name, column_name, cell, cell IS NULL AS is_null,
    trim(cell, ' ') IN ('', 'nan', 'NaN', 'null', 'NULL', 'None', 'none') AS is_marker
  FROM stacked UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked
  ))
),
expected AS (
  SELECT table_name, unnest(string_split(names, ' ')) AS column_name FROM (VALUES
    ('passengers_labelled', 'survived pclass name sex age sibsp parch ticket fare cabin embarked'),
    ('passengers_unlabelled', 'pclass name sex age sibsp parch ticket fare cabin embarked'),
    ('survival_labels', 'survived')
  ) AS tables(table_name, names)
)
SELECT table_name, column_name, count(is_null) AS total_rows,
  count(*) FILTER (is_null) AS null_cells, count(*) FILTER (is_marker) AS marker_cells,
  count(DISTINCT cell) FILTER (NOT is_marker) AS distinct_values,
  (min(length(cell)) FILTER (NOT is_marker))::INTEGER AS min_length,
  (max(length(cell)) FILTER (NOT is_marker))::INTEGER AS max_length
FROM expected LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
