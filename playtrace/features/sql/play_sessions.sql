-- Play sessions, and whether a tilting leave ends them.
-- uses: session_events, tilt_event_pairs
SELECT s.*,
       EXISTS (
           SELECT 1 FROM tilt_event_pairs p
           WHERE p.actor_account_id = s.actor_account_id AND p.leave_time = s.session_end
       ) AS ended_in_tilt
FROM (
    SELECT actor_account_id, session_number,
           min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count
    FROM session_events
    GROUP BY actor_account_id, session_number
) s
