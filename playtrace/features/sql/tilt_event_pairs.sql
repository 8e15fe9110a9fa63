-- Each bad event with each leave of its account in the following ten seconds.
-- uses: timeline
SELECT DISTINCT t.actor_account_id, t.kind, t.seq AS trigger_seq, t.ts AS trigger_time,
       l.seq AS leave_seq, l.ts AS leave_time, epoch_us(l.ts) - epoch_us(t.ts) AS delay_micros
FROM timeline t
JOIN timeline l
  ON l.actor_account_id = t.actor_account_id AND l.ts BETWEEN t.ts AND t.ts + INTERVAL 10 SECOND
WHERE t.kind IS NOT NULL AND l.logname_en = 'LeaveWorld'
