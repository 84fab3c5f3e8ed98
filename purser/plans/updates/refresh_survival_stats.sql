WITH cleaned_rows AS $upsert_passenger_updates
SELECT coalesce(new.stat_table, old.stat_table) AS stat_table,
  coalesce(new.group_value, old.group_value) AS group_value,
  coalesce(new.total_passengers, 0) AS total_passengers,
  new.survived_count, new.survival_rate_percent, new.avg_age, new.avg_fare,
  coalesce(old.total_passengers, 0) AS previous_passengers
FROM $report_tables new FULL JOIN $survival_stats_tables old
  ON new.stat_table = old.stat_table AND new.group_value IS NOT DISTINCT FROM old.group_value
