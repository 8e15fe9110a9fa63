-- Event numbers that occur more than once.
SELECT seq, count(*) AS row_count,
       count(DISTINCT (seq, time, logid, actor_account_id, actor_code, log_detail_code, entity_code,
                       target_code, link_id, memo)) AS variant_count,
       count(DISTINCT actor_account_id) AS account_count, count(DISTINCT source_file) AS file_count
FROM action_log
WHERE seq IS NOT NULL
GROUP BY seq
HAVING count(*) > 1
