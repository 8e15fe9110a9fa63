-- Each account's first and last activity and its number of events.
-- uses: game_events
SELECT actor_account_id, min(ts) AS first_time, max(ts) AS last_time, max(date) AS last_date,
       ((epoch(date_trunc('second', max(ts))) - epoch(date_trunc('second', min(ts)))) / 60)
           ::DECIMAL(27, 6) AS minutes_played,
       count(seq) AS activity_count
FROM game_events
GROUP BY actor_account_id
