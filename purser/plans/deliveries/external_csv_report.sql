WITH lines AS (
  SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) AS number
  FROM (
    SELECT file_id, regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '[^\r\n]+') AS found
    FROM manifest_files WHERE folder = 'labelled'
  )
),
sound AS (
  SELECT *, len(string_split(regexp_replace(line, '"[^"]*"', '', 'g'), ',')) AS width
  FROM lines WHERE regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+')
),
-- Each sound line under its header is a well-formed file of its own.
pieces AS (
  SELECT [file_id, data.number] AS file_id, 'labelled' AS folder,
    header.line || chr(10) || data.line AS body
  FROM sound header JOIN sound data USING (file_id, width)
  WHERE header.number = 1 AND data.number > 1 AND list_has_all(
    string_split(lower(replace(header.line, '"', '')), ','),
    string_split(
      'passengerid,survived,pclass,name,sex,age,sibsp,parch,ticket,fare,cabin,embarked', ','
    )
  )
),
raw_rows AS (WITH manifest_files AS (FROM pieces) FROM $read_manifest_files),
cleaned_rows AS $typed_cells
SELECT * FROM $report_tables
