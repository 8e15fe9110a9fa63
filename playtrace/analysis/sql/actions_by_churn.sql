-- What the accounts under each raw churn label do.
-- uses: game_events
SELECT logname_en, churn_yn, count(*) AS event_count, count(code) AS decoded_count,
       count(DISTINCT actor_account_id) AS account_count
FROM game_events
JOIN (SELECT DISTINCT actor_account_id, churn_yn FROM churn_labels) USING (actor_account_id)
GROUP BY logname_en, churn_yn
