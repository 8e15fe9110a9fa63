-- Events and accounts by action and result, with subtotals.
-- uses: game_events
SELECT CASE grouping(logname_en, code) WHEN 0 THEN 'code' WHEN 1 THEN 'action' ELSE 'total' END AS level,
       logname_en, code, code_description,
       count(*) AS event_count, count(DISTINCT actor_account_id) AS account_count
FROM game_events
GROUP BY GROUPING SETS ((logname_en, code, code_description), (logname_en), ())
