-- Deaths, leaves, broken items and lost duels per account and active day.
-- uses: timeline
SELECT actor_account_id, date,
       count(DISTINCT seq) FILTER (kind = 'die') AS die_count,
       count(DISTINCT seq) FILTER (logname_en = 'LeaveWorld') AS leave_world_count,
       count(DISTINCT seq) FILTER (kind = 'broke_item') AS break_item_count,
       count(DISTINCT seq) FILTER (kind = 'lost_duel_pc') AS lost_duel_pc_count,
       count(DISTINCT seq) FILTER (kind = 'lost_duel_team') AS lost_duel_team_count
FROM timeline
GROUP BY actor_account_id, date
