SELECT lower(trim(split_part(name, ',', 1), ' ')) AS surname,
  upper(trim(ticket, ' ')) AS ticket_key, count(*) AS members, max(family_size) AS declared_size,
  count(*) FILTER (survived = 1) AS survivors, count(*) FILTER (survived = 0) AS deaths,
  CASE WHEN survivors > 0 AND deaths > 0 THEN 'mixed' WHEN survivors > 0 THEN 'all_survived'
    WHEN deaths > 0 THEN 'all_died' ELSE 'unknown' END AS outcome
FROM $process_passengers
WHERE contains(name, ',') AND surname <> '' AND regexp_matches(ticket, '[0-9]')
GROUP BY 1, 2 HAVING count(*) > 1
