-- Play sessions with their numbers of events and leaves.
-- uses: session_events
SELECT actor_account_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
       count(*) FILTER (logname_en = 'LeaveWorld') AS leave_count
FROM session_events
GROUP BY actor_account_id, session_number
