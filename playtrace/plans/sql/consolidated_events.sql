-- The decoded event table.
-- uses: game_events
SELECT seq, entity_code, target_code, log_detail_code, time, actor_account_id,
       logname_en, log_detail_name, code, code_description
FROM game_events
