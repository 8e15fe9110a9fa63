-- The 28-day series, idle days repeating the nearest active day.
-- uses: series_days, daily_event_counts
SELECT s.actor_account_id, s.date, s.rn, s.null_row, d.* EXCLUDE (actor_account_id, date)
FROM series_days s
LEFT JOIN daily_event_counts d
  ON d.actor_account_id = s.actor_account_id AND d.date = coalesce(s.active_before, s.active_after)
