SELECT * FROM passengers_labelled
UNION ALL BY NAME
SELECT u.*, l.survived
FROM passengers_unlabelled u LEFT JOIN survival_labels l ON u.passenger_id = l.passenger_id
