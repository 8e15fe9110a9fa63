-- The entries with events that the draft of the code dictionary decodes differently.
-- uses: game_events, checked_code_draft
SELECT log_detail_name AS category, detail_number::INTEGER AS code,
       CASE WHEN e.code IS NULL THEN 'added' WHEN d.code IS NULL THEN 'removed' ELSE 'reworded' END
           AS change,
       e.code_description AS old_description, d.code_description AS new_description,
       count(*) AS event_count, count(DISTINCT actor_account_id) AS account_count
FROM game_events e
LEFT JOIN checked_code_draft d
  ON d.status = 'ok' AND d.category = e.log_detail_name AND d.code = e.detail_number
WHERE e.code IS DISTINCT FROM d.code OR e.code_description IS DISTINCT FROM d.code_description
GROUP BY ALL
