WITH observed AS (
  SELECT survived, [
    sex, pclass::VARCHAR, embarked, age_group, fare_group, deck, title, family_size::VARCHAR
  ] AS traits, count(*) AS copies
  FROM $process_passengers p
  WHERE survived IN (0, 1) AND passenger_id IS NOT NULL
    AND NOT EXISTS (FROM passengers_unlabelled u WHERE u.passenger_id = p.passenger_id)
  GROUP BY ALL
),
met AS (
  SELECT survived, copies, chosen,
    [if(chosen >> (i - 1) & 1 = 1, traits[i], NULL) FOR i IN range(1, 9)] AS demands
  FROM observed, range(256) choices(chosen)
),
counted AS (
  SELECT survived, chosen, demands, sum(copies)::BIGINT AS hits,
    (sum(hits) OVER (PARTITION BY demands))::BIGINT AS passengers
  FROM met WHERE list_count(demands) = bit_count(chosen) GROUP BY survived, chosen, demands
),
frequent AS (FROM counted WHERE 200 * hits >= (SELECT sum(copies) FROM observed)),
beaten AS (
  SELECT rule.survived, rule.demands
  FROM frequent rule JOIN range(256) subsets(subset)
    ON subset & rule.chosen = subset AND subset <> rule.chosen
  JOIN frequent simpler ON simpler.survived = rule.survived AND simpler.demands
    = [if(subset >> (i - 1) & 1 = 1, rule.demands[i], NULL) FOR i IN range(1, 9)]
  WHERE simpler.hits * rule.passengers >= rule.hits * simpler.passengers
),
shares AS (SELECT survived, hits / passengers AS share FROM counted WHERE chosen = 0)
SELECT survived, demands[1] AS sex, demands[2]::INTEGER AS pclass, demands[3] AS embarked,
  demands[4] AS age_group, demands[5] AS fare_group, demands[6] AS deck, demands[7] AS title,
  demands[8]::INTEGER AS family_size, bit_count(chosen)::INTEGER AS conditions, passengers, hits,
  hits / passengers AS confidence, confidence / share AS lift
FROM frequent ANTI JOIN beaten USING (survived, demands) JOIN shares USING (survived)
WHERE chosen > 0 AND 5 * hits >= 4 * passengers
