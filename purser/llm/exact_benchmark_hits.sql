-- Each document's words that lie in a window of ten benchmark words, and the items of those.
WITH texts AS (
  SELECT doc_id, NULL AS item_id, text FROM documents
  UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
worded AS (
  SELECT doc_id, item_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
  ) AS words
  FROM texts
),
runs AS (
  SELECT *, list(word) OVER (
    PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
  ) AS run
  FROM (
    SELECT doc_id, item_id, len(words) AS n_words,
      unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
  )
),
windows AS (
  SELECT item_id, run, len(run) AS size
  FROM runs WHERE item_id IS NOT NULL AND len(run) = least(n_words, 10)
),
covered AS (
  SELECT doc_id, windows.item_id, unnest(range(place, place + sizes.size)) AS place
  FROM runs, (SELECT DISTINCT size FROM windows) sizes, windows
  WHERE doc_id IS NOT NULL AND windows.size = sizes.size AND windows.run = runs.run[:sizes.size]
),
hits AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
  FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
