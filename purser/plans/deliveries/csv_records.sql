-- Every record of the delivered files as a list of texts; the header is number 1.
SELECT file_id, folder, number,
  list_transform(
    regexp_extract_all(',' || record, ',((?:[^",]|"[^"]*")*)', 1),
    lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
  ) AS fields
FROM (
  SELECT file_id, folder, unnest(records) AS record, generate_subscripts(records, 1) AS number
  FROM (
    SELECT file_id, folder,
      regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '(?:[^"\r\n]|"[^"]*")+') AS records
    FROM manifest_files
  )
)
