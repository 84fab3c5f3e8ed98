WITH delivered AS $accepted_records,
passengers_labelled AS (SELECT * EXCLUDE (folder) FROM delivered WHERE folder = 'labelled'),
passengers_unlabelled AS (
  SELECT * EXCLUDE (folder, survived) FROM delivered WHERE folder = 'unlabelled'
),
survival_labels AS (SELECT passenger_id, survived FROM delivered WHERE folder = 'labels')
SELECT * FROM $survival_stats_tables
