-- The first delivery of each distinct record, and its number of copies.
SELECT seq, time, logid, actor_account_id, actor_code, log_detail_code, entity_code, target_code,
       link_id, memo,
       first(source_file ORDER BY received_at, source_file) AS source_file,
       min(received_at) AS received_at, count(*) AS copy_count
FROM action_log
GROUP BY ALL
