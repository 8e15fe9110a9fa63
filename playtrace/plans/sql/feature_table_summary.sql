-- What the four feature tables hold for each account.
-- uses: frequency_table, ranked_dates, tilt_agg, time_series_table
SELECT f.*,
       (SELECT count(*) FROM ranked_dates r WHERE r.actor_account_id = f.actor_account_id) AS ranked_rows,
       (SELECT count(*) FROM tilt_agg t WHERE t.actor_account_id = f.actor_account_id) AS tilt_rows,
       (SELECT count(*) FROM time_series_table s
        WHERE s.actor_account_id IS NOT DISTINCT FROM f.actor_account_id) AS series_rows,
       (SELECT max(distinct_date) FROM ranked_dates r
        WHERE r.actor_account_id = f.actor_account_id) AS latest_date,
       (SELECT max(count_die_tilt + count_broke_item_tilt + lost_duel_pc_tilt + lost_duel_team_tilt)
        FROM tilt_agg t WHERE t.actor_account_id = f.actor_account_id) AS tilt_total,
       (SELECT count(*) FROM time_series_table s
        WHERE s.actor_account_id = f.actor_account_id AND NOT null_row) AS series_active_days
FROM frequency_table f
