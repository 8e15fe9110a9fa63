-- Each account's busiest 60 seconds, longest day and longest pause.
-- uses: steps
SELECT actor_account_id, count(*) AS event_count, max(minute_events) AS peak_minute_events,
       max(day_hours)::INTEGER AS peak_day_hours, max(pause) AS longest_pause_micros
FROM (
    SELECT actor_account_id,
           count(*) OVER (by_clock RANGE INTERVAL 60 SECOND PRECEDING) AS minute_events,
           count(DISTINCT hour(ts)) OVER (PARTITION BY actor_account_id, ts::DATE) AS day_hours,
           epoch_us(ts) - epoch_us(lag(ts) OVER by_clock) AS pause
    FROM steps
    WINDOW by_clock AS (PARTITION BY actor_account_id ORDER BY ts)
)
GROUP BY actor_account_id
