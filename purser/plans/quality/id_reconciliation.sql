WITH ids AS (
  SELECT coalesce(a, 0) AS a, coalesce(b, 0) AS b, coalesce(c, 0) AS c
  FROM (SELECT passenger_id, count(*) AS a FROM passengers_labelled GROUP BY 1)
  FULL JOIN (SELECT passenger_id, count(*) AS b FROM passengers_unlabelled GROUP BY 1)
    USING (passenger_id)
  FULL JOIN (SELECT passenger_id, count(*) AS c FROM survival_labels GROUP BY 1)
    USING (passenger_id)
  WHERE passenger_id IS NOT NULL
)
SELECT a > 0 AS in_labelled, b > 0 AS in_unlabelled, c > 0 AS in_labels, count(*) AS ids,
  sum(a)::BIGINT AS labelled_rows, sum(b)::BIGINT AS unlabelled_rows, sum(c)::BIGINT AS label_rows,
  sum(a + b * greatest(1, c))::BIGINT AS merged_rows
FROM ids GROUP BY 1, 2, 3
