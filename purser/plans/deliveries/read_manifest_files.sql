WITH records AS $csv_records,
headers AS (
  SELECT file_id, list_transform(fields, lambda field: lower(field)) AS header
  FROM records WHERE number = 1
)
SELECT file_id, folder,
  fields[list_position(header, 'passengerid')] AS passenger_id,
  fields[list_position(header, 'survived')] AS survived,
  fields[list_position(header, 'pclass')] AS pclass,
  fields[list_position(header, 'name')] AS name,
  fields[list_position(header, 'sex')] AS sex,
  fields[list_position(header, 'age')] AS age,
  fields[list_position(header, 'sibsp')] AS sibsp,
  fields[list_position(header, 'parch')] AS parch,
  fields[list_position(header, 'ticket')] AS ticket,
  fields[list_position(header, 'fare')] AS fare,
  fields[list_position(header, 'cabin')] AS cabin,
  fields[list_position(header, 'embarked')] AS embarked
FROM records JOIN headers USING (file_id) WHERE number > 1
