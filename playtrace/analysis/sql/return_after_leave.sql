-- Each leave, whether it tilted, and the account's next sign-in.
-- uses: leave_times, timeline, tilt_event_pairs
SELECT l.*,
       EXISTS (
           SELECT 1 FROM tilt_event_pairs p
           WHERE p.actor_account_id = l.actor_account_id AND p.leave_time = l.leave_time
       ) AS tilted,
       ts AS return_time, epoch_us(ts) - epoch_us(leave_time) AS away_micros
FROM leave_times l
ASOF LEFT JOIN (SELECT * FROM timeline WHERE logname_en = 'SignIn') s
  ON s.actor_account_id = l.actor_account_id AND l.leave_time < s.ts
