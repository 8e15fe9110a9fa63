-- The share of bad events followed by a leave, by kind and churn label.
-- uses: followed_triggers, known_churn
SELECT kind, churn, count(*) AS trigger_count, count(*) FILTER (followed) AS followed_count,
       followed_count / trigger_count AS leave_rate
FROM followed_triggers
LEFT JOIN known_churn USING (actor_account_id)
GROUP BY kind, churn
