-- The share of leaves that tilt, by date and over seven dates.
-- uses: timeline, tilt_event_pairs
SELECT *, tilt_count / leave_count AS tilt_share,
       sum(tilt_count) OVER last_week / sum(leave_count) OVER last_week AS week_share
FROM (
    SELECT date, count(DISTINCT (l.actor_account_id, seq)) AS leave_count,
           count(DISTINCT (l.actor_account_id, seq)) FILTER (p.kind IS NOT NULL) AS tilt_count
    FROM timeline l
    LEFT JOIN tilt_event_pairs p ON p.actor_account_id = l.actor_account_id AND p.leave_time = l.ts
    WHERE logname_en = 'LeaveWorld' AND seq IS NOT NULL
    GROUP BY date
)
WINDOW last_week AS (ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
