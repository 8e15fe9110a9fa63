-- The result codes that fail to decode, and why.
-- uses: game_events
SELECT logname_en, log_detail_name AS category, log_detail_code, reason,
       count(*) AS event_count, count(DISTINCT actor_account_id) AS account_count
FROM (
    SELECT *,
           CASE WHEN log_detail_name NOT IN (SELECT category FROM code_dictionary) THEN 'unknown_category'
                WHEN log_detail_code IS NULL THEN 'missing'
                WHEN detail_number IS NULL THEN 'not_integer'
                ELSE 'unlisted' END AS reason
    FROM game_events
    WHERE log_detail_name IS NOT NULL AND code IS NULL
)
GROUP BY ALL
