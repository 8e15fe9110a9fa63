-- The log ids that the action dictionary lacks.
-- uses: looked_up_log
SELECT logid, count(*) AS row_count, count(DISTINCT actor_account_id) AS account_count,
       min(ts) AS first_time, max(ts) AS last_time
FROM looked_up_log
WHERE logname_en IS NULL
GROUP BY logid
