-- The log rows with at least one fault, and their faults.
-- uses: looked_up_log
SELECT source_file, seq, time, logid, actor_account_id, log_detail_code,
       concat_ws(',',
           CASE WHEN seq IS NULL THEN 'no_seq' END,
           CASE WHEN actor_account_id IS NULL THEN 'no_account' END,
           CASE WHEN ts IS NULL THEN 'bad_time' END,
           CASE WHEN logname_en IS NULL THEN 'unknown_action' END,
           CASE WHEN log_detail_code IS NOT NULL AND detail_number IS NULL THEN 'bad_code' END
       ) AS reasons
FROM looked_up_log
WHERE reasons != ''
