SELECT passenger_id, nullif(survived, '') AS survived, nullif(pclass, '') AS pclass,
  nullif(name, '') AS name, nullif(sex, '') AS sex, nullif(age, '') AS age,
  nullif(sibsp, '') AS sibsp, nullif(parch, '') AS parch, nullif(ticket, '') AS ticket,
  nullif(fare, '') AS fare, nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked
FROM passengers_labelled
