SELECT * EXCLUDE (changed_at, received_at) FROM passenger_updates WHERE passenger_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY passenger_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
)
