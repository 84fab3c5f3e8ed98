SELECT u.passenger_id, l.survived, u.* EXCLUDE (passenger_id)
FROM passengers_unlabelled u LEFT JOIN survival_labels l ON u.passenger_id = l.passenger_id
