-- Each account's last 28 days as they were known on each Monday.
-- uses: timeline
WITH arrived AS (
    SELECT *, make_timestamp(epoch_us(received_at)) AS received FROM timeline
), recent AS (
    SELECT *
    FROM (SELECT *, date_trunc('week', ts)::DATE + unnest([7, 14, 21, 28, 35]) AS cutoff FROM arrived)
    WHERE received < cutoff AND ts >= cutoff - 28
      AND epoch_us(cutoff::TIMESTAMP) <= (SELECT epoch_us(max(received_at)) FROM action_log)
)
SELECT r.actor_account_id, cutoff, count(DISTINCT r.date)::INTEGER AS active_days,
       (cutoff - max(r.date))::INTEGER AS idle_days,
       count(DISTINCT r.seq) FILTER (r.logname_en = 'LeaveWorld') AS leave_count,
       count(DISTINCT r.seq) FILTER (r.logname_en = 'LeaveWorld' AND t.received < cutoff) AS tilt_count
FROM recent r
LEFT JOIN (SELECT * FROM arrived WHERE kind IS NOT NULL) t
  ON t.actor_account_id = r.actor_account_id AND r.ts BETWEEN t.ts AND t.ts + INTERVAL 10 SECOND
GROUP BY r.actor_account_id, cutoff
