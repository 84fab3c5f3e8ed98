WITH records AS $csv_records,
headers AS (
  SELECT file_id, list_transform(fields, lambda field: lower(field)) AS header
  FROM records WHERE number = 1
),
counts AS (
  SELECT file_id, count(*) AS records,
    count(*) FILTER (len(fields) < len(header)) AS short_records,
    count(*) FILTER (len(fields) > len(header)) AS long_records
  FROM records JOIN headers USING (file_id) WHERE number > 1 GROUP BY file_id
),
required(folder, wanted) AS (VALUES
  ('labelled', 'PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked'),
  ('unlabelled', 'PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked'),
  ('labels', 'PassengerId,Survived')
),
files AS (
  SELECT file_id, folder, min(file_id) OVER (PARTITION BY folder, body) AS first_id,
    list_filter(
      string_split(wanted, ','), lambda name: list_position(header, lower(name)) IS NULL
    ) AS absent
  FROM manifest_files LEFT JOIN headers USING (file_id) LEFT JOIN required USING (folder)
)
SELECT file_id, folder, coalesce(len(absent) = 0, false) AS accepted,
  coalesce(array_to_string(absent, ','), '') AS lacking,
  coalesce(records, 0) AS records, coalesce(short_records, 0) AS short_records,
  coalesce(long_records, 0) AS long_records, nullif(first_id, file_id) AS copy_of
FROM files LEFT JOIN counts USING (file_id)
