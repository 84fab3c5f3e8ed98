WITH per_id AS (
  SELECT passenger_id, count(*) AS label_rows,
    count(*) FILTER (regexp_full_match(survived, ' *[+-]?0+ *')) > 0 AS says_0,
    count(*) FILTER (regexp_full_match(survived, ' *[+]?0*1 *')) > 0 AS says_1
  FROM survival_labels GROUP BY passenger_id
)
SELECT u.*,
  CASE WHEN says_0 <> says_1 THEN says_1::INTEGER END AS survived,
  coalesce(label_rows, 0) AS label_rows,
  CASE WHEN l.label_rows IS NULL THEN 'absent' WHEN says_0 AND says_1 THEN 'conflict'
    WHEN says_0 OR says_1 THEN 'ok' ELSE 'invalid' END AS label_status
FROM passengers_unlabelled u LEFT JOIN per_id l ON u.passenger_id = l.passenger_id
