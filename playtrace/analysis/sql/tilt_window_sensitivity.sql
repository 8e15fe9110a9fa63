-- Tilting leaves and accounts under several windows.
-- uses: timeline, trigger_kinds
SELECT w.kind, window_seconds,
       count(DISTINCT (actor_account_id, seq)) FILTER (seq IS NOT NULL) AS tilt_count,
       count(DISTINCT actor_account_id) AS account_count
FROM (SELECT kind, unnest([1, 5, 10, 30, 60, 300]) AS window_seconds FROM trigger_kinds) w
LEFT JOIN (
    SELECT t.kind, l.actor_account_id, l.seq, epoch_us(l.ts) - epoch_us(t.ts) AS delay
    FROM timeline t
    JOIN timeline l
      ON l.actor_account_id = t.actor_account_id AND l.ts BETWEEN t.ts AND t.ts + INTERVAL 300 SECOND
    WHERE t.kind IS NOT NULL AND l.logname_en = 'LeaveWorld' AND l.seq IS NOT NULL
) p ON p.kind = w.kind AND p.delay <= window_seconds * 1000000
GROUP BY w.kind, window_seconds
