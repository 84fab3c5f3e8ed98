-- Among equally frequent values, mode takes the first that it meets.
SELECT passenger_id,
  mode(survived ORDER BY survived) AS survived,
  mode(pclass ORDER BY pclass) AS pclass,
  mode(name ORDER BY name) AS name,
  mode(sex ORDER BY sex) AS sex,
  mode(age ORDER BY age) AS age,
  mode(sibsp ORDER BY sibsp) AS sibsp,
  mode(parch ORDER BY parch) AS parch,
  mode(ticket ORDER BY ticket) AS ticket,
  mode(fare ORDER BY fare) AS fare,
  mode(cabin ORDER BY cabin) AS cabin,
  mode(embarked ORDER BY embarked) AS embarked,
  count(*) AS row_count
FROM $typed_passengers WHERE passenger_id IS NOT NULL GROUP BY passenger_id
