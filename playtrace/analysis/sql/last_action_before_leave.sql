-- The latest other event at or before each leave.
-- uses: leave_times, timeline
SELECT l.*, logname_en AS last_action, code AS last_code,
       epoch_us(leave_time) - epoch_us(ts) AS delay_micros
FROM leave_times l
ASOF LEFT JOIN (
    SELECT * FROM timeline
    WHERE logname_en != 'LeaveWorld'
    QUALIFY row_number() OVER (PARTITION BY actor_account_id, ts ORDER BY logname_en, code NULLS LAST) = 1
) e ON e.actor_account_id = l.actor_account_id AND l.leave_time >= e.ts
