-- Every log row with what the dictionaries say about it, and its trigger kind if it is a bad event.
-- uses: parsed_log
SELECT l.*, a.logname_en, a.log_detail_code AS log_detail_name, c.code, c.code_description,
       CASE WHEN a.logname_en = 'Die' THEN 'die'
            WHEN a.logname_en = 'ResultOfTransform' AND c.code = 2 THEN 'broke_item'
            WHEN a.logname_en = 'DuelEnd(PC)' AND c.code = 2 THEN 'lost_duel_pc'
            WHEN a.logname_en = 'DuelEnd(Team)' AND c.code = 2 THEN 'lost_duel_team' END AS kind
FROM parsed_log l
LEFT JOIN action_dictionary a ON a.logid::BIGINT = l.action_number
LEFT JOIN code_dictionary c ON c.category = a.log_detail_code AND c.code = l.detail_number
