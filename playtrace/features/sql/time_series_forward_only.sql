-- The 28-day series in which idle days repeat earlier days only.
-- uses: series_days, daily_event_counts
SELECT s.actor_account_id, s.date, s.rn, s.null_row, d.* EXCLUDE (actor_account_id, date),
       (s.date - d.date)::INTEGER AS stale_days
FROM series_days s
LEFT JOIN daily_event_counts d ON d.actor_account_id = s.actor_account_id AND d.date = s.active_before
WHERE s.actor_account_id IS NOT NULL
