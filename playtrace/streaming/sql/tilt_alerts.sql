-- Each numbered tilting leave, once per trigger kind.
-- uses: tilt_event_pairs
SELECT DISTINCT actor_account_id, kind, leave_seq, leave_time
FROM tilt_event_pairs
WHERE leave_seq IS NOT NULL
