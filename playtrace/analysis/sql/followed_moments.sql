-- Each instant of an account's timeline, and whether a leave follows within ten seconds.
-- uses: timeline
SELECT e.actor_account_id, e.ts, epoch_us(l.ts) - epoch_us(e.ts) AS micros_to_leave,
       coalesce(l.ts <= e.ts + INTERVAL 10 SECOND, false) AS followed
FROM (SELECT DISTINCT actor_account_id, ts FROM timeline) e
ASOF LEFT JOIN (SELECT * FROM timeline WHERE logname_en = 'LeaveWorld') l
  ON l.actor_account_id = e.actor_account_id AND e.ts <= l.ts
