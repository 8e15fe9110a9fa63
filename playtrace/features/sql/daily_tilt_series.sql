-- Tilting leaves on each day of the 28-day series.
-- uses: series_days, tilt_event_pairs
SELECT s.actor_account_id, s.date, s.rn, s.null_row,
       count(DISTINCT leave_seq) FILTER (kind = 'die') AS count_die_tilt,
       count(DISTINCT leave_seq) FILTER (kind = 'broke_item') AS count_broke_item_tilt,
       count(DISTINCT leave_seq) FILTER (kind = 'lost_duel_pc') AS lost_duel_pc_tilt,
       count(DISTINCT leave_seq) FILTER (kind = 'lost_duel_team') AS lost_duel_team_tilt
FROM series_days s
LEFT JOIN tilt_event_pairs p ON p.actor_account_id = s.actor_account_id AND p.leave_time::DATE = s.date
WHERE s.actor_account_id IS NOT NULL
GROUP BY ALL
