-- Each event with the number of its session; a pause of over 30 minutes starts a new one.
-- uses: timeline
SELECT *, (1 + count(*) FILTER (opens) OVER by_time)::INTEGER AS session_number
FROM (
    SELECT *, ts > lag(ts) OVER (PARTITION BY actor_account_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens
    FROM timeline
)
WINDOW by_time AS (PARTITION BY actor_account_id ORDER BY ts)
