-- Each event that is followed by over seven days of silence of its account.
-- uses: timeline
SELECT actor_account_id, ts AS last_seen, ts + INTERVAL 7 DAY AS alert_time,
       lead(ts) OVER (PARTITION BY actor_account_id ORDER BY ts) AS returned_at
FROM (SELECT DISTINCT actor_account_id, ts FROM timeline)
QUALIFY coalesce(returned_at, max(ts) OVER ()) > alert_time
