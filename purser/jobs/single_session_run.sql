SELECT
  (SELECT count(*) FROM passengers_labelled) AS labelled_rows,
  (SELECT count(*) FROM passengers_unlabelled) AS unlabelled_rows,
  (SELECT count(*) FROM survival_labels) AS label_rows,
  (SELECT count(*) FROM $merge_passengers) AS merged_rows,
  (SELECT count(*) FROM $clean_passengers) AS cleaned_rows,
  (SELECT count(*) FROM $process_passengers) AS processed_rows,
  (SELECT count(*) FROM $survival_stats_tables) AS stat_rows,
  *
FROM $fill_values
