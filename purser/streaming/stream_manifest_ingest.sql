WITH folders AS (
  SELECT folder, count(*) AS files, count(*) FILTER (NOT accepted) AS rejected_files
  FROM $validate_manifest_files GROUP BY folder
)
SELECT f.folder, files, rejected_files, count(r.folder) AS records,
  count(r.folder) - count(passenger_id) AS records_without_id,
  count(DISTINCT passenger_id) AS passengers
FROM folders f LEFT JOIN $accepted_records r ON f.folder = r.folder
GROUP BY f.folder, files, rejected_files
