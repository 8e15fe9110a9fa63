-- The 28-day series as one row per labelled account.
-- uses: time_series_table, known_churn
SELECT actor_account_id, churn, min(date) AS start_date,
       list(null_row ORDER BY rn) AS null_row,
       list(die_count ORDER BY rn) AS die_count,
       list(leave_world_count ORDER BY rn) AS leave_world_count,
       list(break_item_count ORDER BY rn) AS break_item_count,
       list(lost_duel_pc_count ORDER BY rn) AS lost_duel_pc_count,
       list(lost_duel_team_count ORDER BY rn) AS lost_duel_team_count
FROM time_series_table
JOIN known_churn USING (actor_account_id)
GROUP BY actor_account_id, churn
