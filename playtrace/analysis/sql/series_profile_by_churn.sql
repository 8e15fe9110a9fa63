-- The average 28-day course of churners and stayers.
-- uses: time_series_table, known_churn
SELECT churn, rn, count(*) AS account_count, avg((NOT null_row)::INTEGER) AS active_share,
       avg(die_count) AS mean_die_count,
       avg(leave_world_count) AS mean_leave_world_count,
       avg(break_item_count) AS mean_break_item_count,
       avg(lost_duel_pc_count) AS mean_lost_duel_pc_count,
       avg(lost_duel_team_count) AS mean_lost_duel_team_count
FROM time_series_table
JOIN known_churn USING (actor_account_id)
GROUP BY churn, rn
