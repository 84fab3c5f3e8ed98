-- The records of the accepted files, with their ids read as numbers.
SELECT * EXCLUDE (file_id) REPLACE (
  TRY_CAST(regexp_extract(passenger_id, '^ *([+-]?[0-9]+) *\z', 1) AS BIGINT) AS passenger_id
)
FROM $read_manifest_files
WHERE file_id IN (SELECT file_id FROM $validate_manifest_files WHERE accepted)
