-- Game-wide events, leaves and bad events in one-hour windows that start every quarter hour.
-- uses: game_events
SELECT time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(back) AS window_start, count(*) AS event_count,
       count(*) FILTER (logname_en = 'LeaveWorld') AS leave_count, count(kind) AS trigger_count,
       leave_count / event_count AS leave_share
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM game_events WHERE ts IS NOT NULL)
GROUP BY window_start
