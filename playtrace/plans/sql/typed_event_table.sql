-- Decoded events with real times.
-- uses: game_events
SELECT seq, actor_account_id, logname_en, code, ts AS event_time, date AS event_date,
       date_trunc('month', date)::DATE AS event_month
FROM game_events
