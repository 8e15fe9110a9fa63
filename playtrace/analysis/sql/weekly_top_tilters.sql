-- The ten accounts with the most tilting leaves in each week.
-- uses: tilt_event_pairs
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY tilt_count DESC, actor_account_id))::INTEGER
           AS position,
       actor_account_id, tilt_count
FROM (
    SELECT date_trunc('week', leave_time)::DATE AS week_start, actor_account_id,
           count(DISTINCT leave_seq) AS tilt_count
    FROM tilt_event_pairs
    GROUP BY ALL
)
WHERE tilt_count > 0
QUALIFY position <= 10
