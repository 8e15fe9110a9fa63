-- Each account's distinct tilting leaves by trigger kind.
-- uses: game_events, tilt_event_pairs
SELECT actor_account_id,
       count(DISTINCT leave_seq) FILTER (kind = 'die') AS count_die_tilt,
       count(DISTINCT leave_seq) FILTER (kind = 'broke_item') AS count_broke_item_tilt,
       count(DISTINCT leave_seq) FILTER (kind = 'lost_duel_pc') AS lost_duel_pc_tilt,
       count(DISTINCT leave_seq) FILTER (kind = 'lost_duel_team') AS lost_duel_team_tilt
FROM (SELECT DISTINCT actor_account_id FROM game_events WHERE actor_account_id IS NOT NULL)
LEFT JOIN tilt_event_pairs USING (actor_account_id)
GROUP BY actor_account_id
