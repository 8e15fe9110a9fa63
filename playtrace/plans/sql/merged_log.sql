-- The log after the later delivery has replaced rows by event number.
SELECT * FROM action_log l WHERE NOT EXISTS (SELECT 1 FROM log_redelivery r WHERE r.seq = l.seq)
UNION ALL
SELECT * FROM log_redelivery
WHERE seq IS NOT NULL
QUALIFY received_at = max(received_at) OVER (PARTITION BY seq)
