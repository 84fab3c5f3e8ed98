WITH sourced AS (
  SELECT 'labelled' AS source, * FROM passengers_labelled
  UNION ALL BY NAME SELECT 'unlabelled' AS source, * FROM passengers_unlabelled
  UNION ALL BY NAME SELECT 'updates' AS source, * FROM passenger_updates
),
raw_rows AS (SELECT *, name AS raw_name, ticket AS raw_ticket FROM sourced),
keyed AS (
  SELECT source, passenger_id, raw_name, raw_ticket,
    lower(trim(name, ' ')) AS name_key, lower(trim(ticket, ' ')) AS ticket_key
  FROM $read_cells
),
orphans AS (
  SELECT * EXCLUDE (passenger_id), count(*) AS row_count
  FROM keyed WHERE passenger_id IS NULL GROUP BY ALL
),
pairs AS (
  SELECT DISTINCT o.name_key, ticket_key, k.passenger_id,
    string_split(o.name_key, '') AS ours, string_split(k.name_key, '') AS theirs
  FROM orphans o JOIN keyed k USING (ticket_key)
  WHERE k.passenger_id IS NOT NULL AND regexp_matches(ticket_key, '[0-9]')
    AND abs(length(o.name_key) - length(k.name_key)) <= 2
),
-- DuckDB counts edits in bytes, so each character of a pair is first given a byte of its own.
distances AS (
  SELECT name_key, ticket_key, passenger_id, levenshtein(
    array_to_string([chr(list_position(alphabet, c)) FOR c IN ours], ''),
    array_to_string([chr(list_position(alphabet, c)) FOR c IN theirs], '')
  )::INTEGER AS distance
  FROM (SELECT *, list_distinct(ours || theirs) AS alphabet FROM pairs)
),
nearest AS (
  SELECT name_key, ticket_key, distance,
    count(DISTINCT passenger_id) AS ids, min(passenger_id) AS found
  FROM distances WHERE distance <= 2 GROUP BY name_key, ticket_key, distance
  QUALIFY distance = min(distance) OVER (PARTITION BY name_key, ticket_key)
)
SELECT source, raw_name AS name, raw_ticket AS ticket, row_count,
  CASE WHEN ids = 1 THEN 'matched' WHEN ids > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status,
  if(ids = 1, found, NULL) AS passenger_id, distance, coalesce(ids, 0) AS nearest_ids
FROM orphans LEFT JOIN nearest USING (name_key, ticket_key)
